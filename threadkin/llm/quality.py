"""Rule-based quality filtering: compute text metrics once, store a failure bitmask, and apply a policy later.

The metrics table holds a few numbers per document. Evaluating another policy or running a rule ablation
only needs bitwise operations on that table and never rescans the text. This module uses only built-in
Spark functions, and computing the metrics requires no shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadkin.llm.blocklist import count_blocked_words
from threadkin.llm.frames import let, text_or_empty

WINDOW_WORDS = 5

# Punctuation that ends a complete line.
_TERMINAL_PUNCTUATION = ".!?…。！？\"'”»"

# An n-gram's sort key packs its hash above this many low bits for its start offset, enough for any array index.
_START_BITS = 31

# Maps each rule name to its SQL failure condition on the metrics. A rule's position determines its
# bit in persisted bitmasks, so this mapping is append-only.
RULES = {
    "too_short": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbol_heavy": "10 * n_symbols > n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "few_letters": "2 * n_letterless_words > n_words",
    "shouting": "2 * n_capitals > word_chars",
    "stuttering": "10 * n_stutters > 3 * n_words",
    "garbled": "100 * n_garbled > word_chars",
    "blocked_words": "n_blocked_words > 1 AND 100 * n_blocked_words > n_words",
    "unfinished_lines": "2 * n_finished_lines < n_lines",
    "too_long": "n_words > 100000",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """Rejects a document that fails any ``fatal`` rule, or more than ``tolerance`` of the ``minor`` ones."""

    version: str
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerance: int = 0

    def keeps(self, failed_bits: Column) -> Column:
        """Return a boolean column that is true where the failure bitmask passes this policy."""
        minor_failures = F.bit_count(failed_bits.bitwiseAND(_rule_bitmask(self.minor)))
        return (failed_bits.bitwiseAND(_rule_bitmask(self.fatal)) == 0) & (
            minor_failures <= self.tolerance
        )


BASE = Policy("base-1", fatal=("too_short", "repeated_windows"))
STANDARD = Policy(
    "standard-1",
    fatal=(
        *BASE.fatal,
        "symbol_heavy",
        "few_letters",
        "shouting",
        "stuttering",
        "garbled",
        "blocked_words",
    ),
    minor=("duplicate_lines", "odd_word_length", "unfinished_lines", "too_long"),
    tolerance=1,
)
STRICT = Policy("strict-1", fatal=(*STANDARD.fatal, *STANDARD.minor))


def compute_quality_metrics(
    docs: DataFrame, blocked_words: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id``, all full-text quality metrics and ``failed_bits`` for each input row.

    Words are split on ASCII whitespace. Null or empty text has all-zero metrics and fails ``too_short``.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input returns no
    rows. ``blocked_words`` match whole runs of letters, case-insensitively (see ``blocklist.py``).
    """
    return _evaluate_rules(docs, F.col("doc_id"), blocked_words)


def apply_policy(metrics: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the ``kept`` flag and the ``policy`` version that produced it to the metrics table."""
    return metrics.withColumns(
        {"kept": policy.keeps(F.col("failed_bits")), "policy": F.lit(policy.version)}
    )


def filter_by_quality(
    docs: DataFrame, policy: Policy = STANDARD, blocked_words: Sequence[str] = ()
) -> DataFrame:
    """Return the rows that pass the policy, with all columns unchanged."""
    metrics = _evaluate_rules(docs, F.struct("*").alias("row"), blocked_words)
    return apply_policy(metrics, policy).filter("kept").select("row.*")


def compute_ablations(metrics: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """For each rule, count failing documents and the documents and words recovered by dropping it from the policy."""
    rules = F.array(
        *[
            F.struct(F.lit(name).alias("rule"), F.lit(bit).alias("bit"))
            for name, bit in RULE_BITS.items()
        ]
    )
    failed_bits = F.col("failed_bits")
    bit = F.col("bit")
    is_recovered = ~policy.keeps(failed_bits) & policy.keeps(
        failed_bits.bitwiseAND(F.bitwise_not(bit))
    )
    return (
        _group_by_failures(metrics)
        .select("*", F.inline(rules))
        .groupBy("rule")
        .agg(
            _sum_if("documents", failed_bits.bitwiseAND(bit) != 0).alias("failing"),
            _sum_if("documents", is_recovered).alias("regained_documents"),
            _sum_if("words", is_recovered).alias("regained_words"),
        )
    )


def compare_policies(
    metrics: DataFrame, old_policy: Policy, new_policy: Policy
) -> DataFrame:
    """Count documents and words by their outcomes under two policies, with each group's combined ``failed_bits``."""
    failed_bits = F.col("failed_bits")
    return (
        _group_by_failures(metrics)
        .groupBy(
            old_policy.keeps(failed_bits).alias("kept_before"),
            new_policy.keeps(failed_bits).alias("kept_after"),
        )
        .agg(
            *[F.sum(name).alias(name) for name in ("documents", "words")],
            F.bit_or(failed_bits).alias("failed_bits"),
        )
    )


def _evaluate_rules(
    docs: DataFrame, passthrough_col: Column, blocked_words: Sequence[str]
) -> DataFrame:
    # Use a generator because, unlike a projection, Spark does not inline it into each rule and filter that uses it.
    metrics = docs.select(
        passthrough_col,
        F.inline(F.array(_compute_text_metrics(text_or_empty(), blocked_words))),
    )
    bitmask_sql = " | ".join(
        f"IF({condition}, {RULE_BITS[name]}L, 0L)" for name, condition in RULES.items()
    )
    return metrics.withColumn("failed_bits", F.expr(bitmask_sql))


def _compute_text_metrics(text: Column, blocked_words: Sequence[str]) -> Column:
    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > WINDOW_WORDS, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": F.size(lines),
            "n_finished_lines": F.size(F.filter(lines, _has_terminal_punctuation)),
            "n_letterless_words": F.size(
                F.filter(words, lambda word: ~word.rlike(r"\p{L}"))
            ),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_stutters": F.size(
                F.filter(words, lambda word, index: word == F.get(words, index - 1))
            ),
            "n_garbled": F.regexp_count(text, F.lit(r"[\x00-\x08\x0E-\x1F\uFFFD]")),
            "n_blocked_words": count_blocked_words(text, blocked_words),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    # Java regexes treat only space and the characters from tab to carriage return as whitespace.
    all_words = F.regexp_extract_all(text, F.lit(r"\S+"), 0)
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def _has_terminal_punctuation(line: Column) -> Column:
    return F.right(F.rtrim(line, F.lit(" \t\v\f\r")), F.lit(1)).isin(
        *_TERMINAL_PUNCTUATION
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting by hash leaves few candidates. Only those are built as strings and sorted again for exact comparison.
    """

    def build_sort_keys(hashes: Column) -> Column:
        def pack_key(start: Column) -> Column:
            parts = [
                F.shiftright(hashes[start + offset], 7 * offset)
                for offset in range(WINDOW_WORDS)
            ]
            return F.shiftleft(
                reduce(lambda a, b: a.bitwiseXOR(b), parts), _START_BITS
            ).bitwiseOR(start)

        return F.transform(
            F.sequence(F.lit(0), F.size(hashes) - WINDOW_WORDS), pack_key
        )

    def build_ngram(key: Column) -> Column:
        start = key.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        ngram = F.concat_ws(
            " ", *[words[start + offset] for offset in range(WINDOW_WORDS)]
        )
        return F.struct(ngram.alias("window"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        counts = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(counts, F.lit(0), lambda total, count: total + count)

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    candidates = _filter_duplicate_keys(
        let(hashes, build_sort_keys), lambda key: F.shiftright(key, _START_BITS)
    )
    duplicates = _filter_duplicate_keys(
        F.transform(candidates, build_ngram), lambda entry: entry["window"]
    )
    return let(F.sort_array(duplicates["start"]), count_covered_words)


def _filter_duplicate_keys(
    entries: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Keep entries with duplicate keys. ``key_fn`` must return the leading sort key so that duplicates are adjacent."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def has_duplicate_key(entry: Column, index: Column) -> Column:
            prev_key, next_key = (
                key_fn(F.get(sorted_entries, index + offset)) for offset in (-1, 1)
            )
            return (key_fn(entry) == prev_key) | (key_fn(entry) == next_key)

        return F.filter(sorted_entries, has_duplicate_key)

    return let(F.sort_array(entries), keep_duplicates)


def _group_by_failures(metrics: DataFrame) -> DataFrame:
    """Aggregate document and word counts by failure bitmask."""
    return metrics.groupBy("failed_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )


def _sum_if(col_name: str, condition: Column) -> Column:
    return F.sum(F.when(condition, F.col(col_name)).otherwise(0))


def _rule_bitmask(rules: Sequence[str]) -> int:
    return sum(RULE_BITS[name] for name in set(rules))
