"""Static range asymmetric numeral system (rANS) coder (Duda 2013) with interleaved lanes (Giesen 2014).

Symbol ``i`` of a block belongs to lane ``i % num_lanes``. All lanes share one stream of 32-bit words and
advance in lockstep using vectorized NumPy operations.
"""

import numpy as np

from threadkin.llm.batches import lengths_to_offsets
from threadkin.llm.shared_files import CorruptFileError

# Frequencies sum to 2^SCALE_BITS.
SCALE_BITS = 20

# Each lane's state stays in [2^31, 2^63).
_STATE_LOWER_BOUND = 1 << 31
_STATE_BITS = 63

# Each lane adds eight bytes of stored state, so small blocks use fewer lanes.
_MAX_LANES = 2048
_SYMBOLS_PER_LANE = 256


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Normalize ``counts`` to sum to ``2 ** SCALE_BITS``, giving every observed symbol a nonzero frequency."""
    is_observed = counts > 0
    free_slots = (1 << SCALE_BITS) - int(is_observed.sum())
    if free_slots < 0:
        raise ValueError(f"at most {1 << SCALE_BITS} distinct symbols can be coded")
    frequencies = (counts / max(counts.sum(), 1) * free_slots).astype(
        np.int64
    ) + is_observed
    frequencies[counts.argmax()] += (1 << SCALE_BITS) - frequencies.sum()
    return frequencies


class RansCoder:
    """Encodes and decodes independent blocks of symbols using a shared ``scaled_frequencies`` table."""

    def __init__(self, frequencies: np.ndarray):
        self._frequencies = frequencies.astype(np.int64)
        self._starts = lengths_to_offsets(self._frequencies)[:-1]
        self._symbol_at = np.repeat(
            np.arange(len(frequencies), dtype=np.uint32), self._frequencies
        )

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode a block, returning the decoder's initial lane states and the word stream in decoding order."""
        num_lanes = min(_MAX_LANES, len(symbols) // _SYMBOLS_PER_LANE + 1)
        states = np.full(num_lanes, _STATE_LOWER_BOUND, np.int64)
        words = [np.zeros(0, np.uint32)]
        for start in reversed(range(0, len(symbols), num_lanes)):
            chunk = symbols[start : start + num_lanes].astype(np.intp)
            state = states[: len(chunk)]
            frequency = self._frequencies.take(chunk)
            if not frequency.all():
                raise ValueError("a symbol is missing from the frequency table")
            renorm_lanes = np.flatnonzero(
                state >> (_STATE_BITS - SCALE_BITS) >= frequency
            )
            words.append(state[renorm_lanes].astype(np.uint32))
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (quotient << SCALE_BITS) + remainder + self._starts.take(chunk)
        return states, np.concatenate(words[::-1])

    def decode(self, states: np.ndarray, words: np.ndarray, count: int) -> np.ndarray:
        """Decode a block of ``count`` symbols and verify that every lane ends in the encoder's initial state."""
        states = states.astype(np.int64)
        symbols = np.empty(count, np.uint32)
        cursor = 0
        for start in range(0, count, len(states)):
            state = states[: count - start]
            slot = state & ((1 << SCALE_BITS) - 1)
            chunk = symbols[start : start + len(state)] = self._symbol_at.take(
                slot
            ).astype(np.intp)
            state[:] = (
                self._frequencies.take(chunk) * (state >> SCALE_BITS)
                + slot
                - self._starts.take(chunk)
            )
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            if cursor + len(renorm_lanes) > len(words):
                raise CorruptFileError("a block ends early")
            state[renorm_lanes] = (
                state[renorm_lanes] << 32 | words[cursor : cursor + len(renorm_lanes)]
            )
            cursor += len(renorm_lanes)
        if cursor != len(words) or (states != _STATE_LOWER_BOUND).any():
            raise CorruptFileError("a block does not decode to its initial state")
        return symbols
