"""Skew-aware joins for data where one post or account holds a large share of the rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache, cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadkin import settings
from threadkin.functions.columns import optimizer_barrier
from threadkin.storage.scratch import checkpoint

# Per-row overhead in a broadcast hash table, excluding the row's values.
_ROW_OVERHEAD_BYTES = 48

# A hot key's rows may all be in one task. Above this replication factor, they are repartitioned first.
_MAX_COPIES_IN_PLACE = 32

# Parquet skips pages per IN-list value only for lists up to the length in this setting.
_IN_FILTER_THRESHOLD_CONF = "spark.sql.parquet.pushdown.inFilterThreshold"
_KEYS_PER_IN_LIST = 128

# Inlining more than a few keys pays off only if the table has more pages (of roughly this size) than there are keys.
_ALWAYS_INLINE_MAX_KEYS = 10
_PAGE_BYTES = 4096


@dataclass(frozen=True)
class KeyFilter:
    """Filters any table to a set of keys of known size. Create one with ``build_key_filter``.

    If the keys are few relative to the table, they become a predicate pushed down to the Parquet scan. For a
    table sorted by the key, only matching pages are then read, regardless of table size. Otherwise a small
    key set is broadcast to avoid shuffling the table, and a large one uses a regular semi join.
    """

    columns: tuple[str, ...]
    count: int
    keys: DataFrame
    literals: Callable[[], list[str]] | None

    def __call__(self, table: DataFrame) -> DataFrame:
        if self.literals and (
            self.count <= _ALWAYS_INLINE_MAX_KEYS
            or _estimate_size_bytes(table) > self.count * _PAGE_BYTES
        ):
            table.sparkSession.conf.set(_IN_FILTER_THRESHOLD_CONF, _KEYS_PER_IN_LIST)
            return table.filter(_build_in_predicate(self.columns[0], self.literals()))
        return lookup_join(table, self.keys, self.columns, "left_semi").select(
            *table.columns
        )

    def on(self, column: str) -> "KeyFilter":
        """Return a filter that applies the same keys to a different column."""
        return replace(self, columns=(column,), keys=self.keys.toDF(column))


def build_key_filter(rows: DataFrame, *columns: str) -> KeyFilter:
    """Build a ``KeyFilter`` from the distinct non-null keys in the string or integer ``columns`` of ``rows``."""
    spark = rows.sparkSession
    keys = rows.select(*columns).dropna().distinct()
    count, can_broadcast = _measure_for_broadcast(keys)
    can_inline = (
        len(columns) == 1 and can_broadcast and count <= settings.LISTED_KEYS.of(spark)
    )
    literals = (
        cache(lambda: [_to_sql_literal(key) for (key,) in sorted(keys.take(count))])
        if can_inline
        else None
    )
    return KeyFilter(
        columns, count, F.broadcast(keys) if can_broadcast else keys, literals
    )


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed ``facts`` to a ``lookup`` table with only a few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only when both sides come directly from a shuffle,
    which a freshly aggregated ``lookup`` does not. Hiding its partitioning from the optimizer forces that shuffle.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return facts.join(lookup.withColumn(keys[0], optimizer_barrier(keys[0])), keys, how)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its measured size is within the threshold."""
    return F.broadcast(rows) if _measure_for_broadcast(rows)[1] else rows


def likely_among(
    rows: DataFrame, wanted: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Filter ``rows`` to the keys in ``wanted``, allowing false positives, without shuffling ``rows``.

    The keys are broadcast as a Bloom filter of bounded size, so there may be any number of them.
    """
    key_hash = F.xxhash64(*columns)
    word_idx = F.pmod(
        key_hash,
        F.lit(
            settings.BROADCAST_BYTES.of(rows.sparkSession) // _ROW_OVERHEAD_BYTES + 1
        ),
    )
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    ]
    bits = reduce(
        Column.bitwiseOR,
        [F.call_function("shiftleft", F.expr("1L"), pos) for pos in bit_positions],
    )
    bloom_filter = F.broadcast(
        wanted.groupBy(word_idx.alias("_word")).agg(F.bit_or(bits).alias("_bits"))
    )
    return rows.join(
        bloom_filter,
        (word_idx == F.col("_word")) & (bits.bitwiseAND(F.col("_bits")) == bits),
        "left_semi",
    )


def repartition_for_fanout(
    rows: DataFrame, keys: Sequence[str], expanded_rows: int, in_ranges: bool = False
) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for the ``expanded_rows`` processed after fan-out.

    Uses range partitioning if ``in_ranges`` is set, and hash partitioning otherwise.
    AQE sizes tasks by their compressed input, and never adds tasks for an aggregation.
    """
    repartition = rows.repartitionByRange if in_ranges else rows.repartition
    if expanded_rows <= settings.TASK_ROWS.of(rows.sparkSession):
        return repartition(*keys)
    return repartition(
        _estimate_num_partitions(rows.sparkSession, expanded_rows), *keys
    )


class HotKeys:
    """Keys with too many rows for one task. Falsy if there are none.

    ``band_counts`` has each hot key's ``key_hash``; its other columns give the numbers of bands (salt buckets).
    """

    def __init__(self, band_counts: DataFrame):
        self._bands = band_counts.drop("key_hash").columns
        self._keys = checkpoint(band_counts)
        self.most_bands = 0
        if not self._keys.isEmpty():
            self.most_bands = max(self._keys.agg(*map(F.max, self._bands)).first())
            self._keys = broadcast_if_small(self._keys)

    def __bool__(self) -> bool:
        return self.most_bands > 0

    def mark(self, rows: DataFrame) -> DataFrame:
        """Join the band counts on ``key_hash``, defaulting to 1 for keys that are not hot."""
        return lookup_join(rows, self._keys, "key_hash", "left").fillna(1, self._bands)

    def mark_for_copying(self, rows: DataFrame) -> DataFrame:
        """Like ``mark``, for rows to be replicated per band. Also repartitions if the replication factor is high."""
        if self.most_bands <= _MAX_COPIES_IN_PLACE:
            return self.mark(rows)
        return self.mark(rows).repartition(
            settings.get_shuffle_partitions(rows.sparkSession), *rows.columns
        )


class SkewAwarePartitioner:
    """Partitions by ``key`` so that task size stays bounded regardless of table size or key skew.

    The materialized ``source`` is scanned to count rows and find hot keys. ``row_size`` is a row's size in user pairs.
    Hot keys are salted into bands by hashing whichever ``salt_cols`` are present. Other keys are not split.
    """

    def __init__(
        self, source: DataFrame, key: str, salt_cols: Sequence[str], row_size: int
    ):
        spark = source.sparkSession
        self._stored = source
        self._key = key
        self._apart_by = salt_cols
        self._size = source.count() * row_size
        self._fits_session = _estimate_num_partitions(
            spark, self._size
        ) == settings.get_shuffle_partitions(spark)

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition the source rows, or rows derived from them, by salted key."""
        return self._dealt(rows).drop("band")

    def join(self, rows: DataFrame, lookup: DataFrame) -> DataFrame:
        """Join source or derived rows to a ``lookup`` table with few rows per key.

        Uses a plain join if the session has enough shuffle partitions, and a salted join otherwise.
        """
        if self._fits_session:
            return rows.join(lookup, self._key)
        replicated = self._in_bands(
            lookup, F.explode(F.sequence(F.lit(0), F.col("bands") - 1))
        )
        return self._dealt(rows).join(replicated, [self._key, "band"]).drop("band")

    def regroup(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Prepare source or derived rows for grouping by other, unskewed ``keys``, with the join's partition count."""
        return (
            rows
            if self._fits_session
            else repartition_for_fanout(rows, keys, self._size)
        )

    @cached_property
    def _hot(self) -> HotKeys:
        bands = F.ceil(
            F.count("*") / settings.TILE_ROWS.of(self._stored.sparkSession)
        ).alias("bands")
        return HotKeys(
            self._stored.groupBy(F.xxhash64(self._key).alias("key_hash"))
            .agg(bands)
            .filter("bands > 1")
        )

    def _dealt(self, rows: DataFrame) -> DataFrame:
        salt_hash = F.xxhash64(
            *[name for name in self._apart_by if name in rows.columns]
        )
        return self._in_bands(rows, F.pmod(salt_hash, "bands"))

    def _in_bands(self, rows: DataFrame, band: Column) -> DataFrame:
        hashed = rows.withColumn("key_hash", F.xxhash64(self._key))
        with_bands = (
            self._hot.mark(hashed)
            if self._hot
            else rows.withColumn("bands", F.expr("1L"))
        )
        return repartition_for_fanout(
            with_bands.select(*rows.columns, band.alias("band")),
            [self._key, "band"],
            self._size,
        )


def tiled_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], num_matches: int = 0
) -> DataFrame:
    """Perform a skew-aware many-to-many inner join, with the sides aliased ``a`` and ``b``.

    AQE considers a join's input size but not its fan-out, so it would assign all matches for a hot key
    to one task. Each hot key's cross product is instead split into a grid of tiles spread across tasks.
    Every input row goes to one row or column of tiles, so every match is produced exactly once.

    Finding hot keys takes an extra scan of both sides, so pass materialized DataFrames. If ``num_matches``
    is given, the join uses enough tasks for each to sort its share of the output in memory.
    """
    keys = [on] if isinstance(on, str) else list(on)
    grids = HotKeys(_compute_hot_key_grids(left, right, keys))
    # URLs are long and share a common prefix, so counting and sorting by hash is much faster.
    left, right = (
        side.withColumn("key_hash", F.xxhash64(*keys)) for side in (left, right)
    )
    if not grids:
        if num_matches > settings.TASK_ROWS.of(left.sparkSession):
            left, right = (
                repartition_for_fanout(side, ["key_hash", *keys], num_matches)
                for side in (left, right)
            )
        return (
            left.alias("a").join(right.alias("b"), ["key_hash", *keys]).drop("key_hash")
        )

    num_partitions = _estimate_num_partitions(left.sparkSession, num_matches)
    left_tiled = _distribute_to_tiles(
        left, grids, num_partitions, hashed="tile_row", repeated="tile_column"
    )
    right_tiled = _distribute_to_tiles(
        right, grids, num_partitions, hashed="tile_column", repeated="tile_row"
    )
    tile_keys = ["key_hash", "tile", "task"]
    return (
        left_tiled.alias("a")
        .join(right_tiled.hint("merge").alias("b"), [*tile_keys, *keys])
        .drop(*tile_keys)
    )


def _estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    return max(
        -(-rows // settings.TASK_ROWS.of(spark)), settings.get_shuffle_partitions(spark)
    )


def _compute_hot_key_grids(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame:
    """Compute the tile grid dimensions for each key with more matches than fit in one tile."""

    def tag_side(rows: DataFrame, on_left: int, on_right: int) -> DataFrame:
        return rows.select(F.xxhash64(*keys), F.lit(on_left), F.lit(on_right)).toDF(
            "key_hash", "height", "width"
        )

    tagged = (
        tag_side(left, 1, 1)
        if left is right
        else tag_side(left, 1, 0).union(tag_side(right, 0, 1))
    )
    tile_rows = settings.TILE_ROWS.of(left.sparkSession)
    grids = tagged.groupBy("key_hash").agg(
        *[(F.sum(dim) / tile_rows).alias(dim) for dim in ("height", "width")]
    )
    hot_grids = grids.filter("height * width > 1")
    return hot_grids.selectExpr(
        "key_hash", "ceil(height) AS tile_rows", "ceil(width) AS tile_columns"
    )


def _distribute_to_tiles(
    rows: DataFrame, grids: HotKeys, num_partitions: int, hashed: str, repeated: str
) -> DataFrame:
    """Salt rows on the ``hashed`` axis, replicate them along the ``repeated`` axis, and partition tiles round-robin.

    The partitions are small in bytes but expensive to process; assigning them explicitly prevents coalescing.
    """
    return (
        grids.mark_for_copying(rows)
        .withColumn(hashed, F.pmod(F.xxhash64(*rows.columns), f"{hashed}s"))
        .withColumn(
            repeated, F.explode(F.sequence(F.lit(0), F.col(f"{repeated}s") - 1))
        )
        .selectExpr(*rows.columns, "tile_row * tile_columns + tile_column AS tile")
        .withColumn(
            "task",
            F.pmod(F.hash("key_hash") + F.col("tile"), F.lit(num_partitions)).cast(
                "int"
            ),
        )
        .repartitionById(num_partitions, "task")
    )


def _measure_for_broadcast(rows: DataFrame) -> tuple[int, bool]:
    """Return the row count and whether the data is small enough to broadcast."""
    row_bytes = F.octet_length(F.concat_ws("", *rows.columns)) + _ROW_OVERHEAD_BYTES
    count, size_bytes = rows.agg(F.count("*"), F.zeroifnull(F.sum(row_bytes))).first()
    return count, size_bytes <= settings.BROADCAST_BYTES.of(rows.sparkSession)


def _estimate_size_bytes(table: DataFrame) -> int:
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _to_sql_literal(key: str | int) -> str:
    """Format a key as a SQL literal. Strings are hex-encoded to avoid escaping."""
    return (
        f"string(X'{key.encode().hex()}')" if isinstance(key, str) else f"{int(key)}L"
    )


def _build_in_predicate(column: str, sorted_literals: list[str]) -> str:
    """Build SQL for a binary search tree of short IN lists, which stays shallow and checks one list per row."""
    if len(sorted_literals) <= _KEYS_PER_IN_LIST:
        return (
            f"{column} IN ({', '.join(sorted_literals)})"
            if sorted_literals
            else "false"
        )
    mid = len(sorted_literals) // 2
    lower = _build_in_predicate(column, sorted_literals[:mid])
    upper = _build_in_predicate(column, sorted_literals[mid:])
    return f"({column} < {sorted_literals[mid]} AND {lower} OR {column} >= {sorted_literals[mid]} AND {upper})"
