"""Build a distributed suffix array and longest common prefix (LCP) array using only built-in Spark functions.

The input is a set of symbol sequences called segments, with one row per ``symbol``, keyed by ``doc_id`` and
``pos``. ``segment`` identifies the segment within its document, ``length`` is the segment length, ``remaining``
counts the symbols from this position to the segment's end, and ``before`` is the previous symbol in the segment.
Each row also represents the suffix from that position to the end of its segment.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from threadkin.operators.joins import lookup_join
from threadkin.operators.ranking import number_rows
from threadkin.storage.scratch import materialize

# Number of prefix-doubling steps within a segment before a global sort replaces each prefix with its rank.
_DOUBLINGS_PER_SORT = 2


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Add each suffix's sorted position as ``place`` and its LCP length with the preceding suffix as ``lcp``.

    ``symbols`` is scanned several times, so pass a materialized DataFrame.
    """
    sorted_suffixes = materialize(
        number_rows(_rank_suffixes(symbols), [], ["ranks", "doc_id", "pos"], "place")
    )
    return _with_lcp(sorted_suffixes).select(*symbols.columns, "place", "lcp")


def segment_window() -> WindowSpec:
    """Return a window partitioned by segment and ordered by position. A segment never spans multiple documents."""
    return Window.partitionBy("doc_id", "segment").orderBy("pos")


def _rank_suffixes(symbols: DataFrame) -> DataFrame:
    """Use prefix doubling to add the sort key ``ranks``: the ranks of each suffix's first 1, 4, 16, ... symbols.

    A segment is finished once the prefix length covers it, so later iterations process only the few long
    segments. Prefixes are deduplicated before sorting, so a very frequent line adds only one row to the sort.
    """
    max_length = symbols.agg(F.zeroifnull(F.max("length"))).first()[0]
    active = symbols.withColumn("ranks", F.array("symbol"))
    finished = []
    prefix_length = 1
    while prefix_length < max_length:
        finished.append(active.filter(F.col("length") <= prefix_length))
        prefixes = active.filter(F.col("length") > prefix_length).withColumn(
            "prefix", F.slice("ranks", -1, 1)
        )
        for _ in range(_DOUBLINGS_PER_SORT):
            second_half = F.coalesce(
                F.lead("prefix", prefix_length).over(segment_window()), F.array()
            )
            prefixes = prefixes.withColumn("prefix", F.concat("prefix", second_half))
            prefix_length *= 2
        # Ranks must be ordered but may have gaps. Sorting distinct rows keeps them deterministic across task retries.
        ranks = (
            prefixes.select("prefix")
            .distinct()
            .orderBy("prefix")
            .withColumn("rank", F.monotonically_increasing_id())
        )
        ranked = lookup_join(prefixes, ranks, "prefix").withColumn(
            "ranks", F.array_append("ranks", F.col("rank"))
        )
        active = materialize(ranked.select(*active.columns))
    return reduce(DataFrame.union, finished, active)


def _with_lcp(sorted_suffixes: DataFrame) -> DataFrame:
    """Add ``lcp`` by bounding it with adjacent suffixes' matching ranks, then comparing symbols within the bounds.

    Comparison is needed only when the two suffixes are preceded by different symbols. Otherwise the LCP is the
    previous position's minus one, which keeps the work at O(n log n) (Kärkkäinen, Manzini and Puglisi 2009).
    """
    predecessors = sorted_suffixes.selectExpr(
        "place + 1 AS place", "struct(doc_id, pos, remaining, before, ranks) AS other"
    )
    num_equal_ranks = F.size(
        F.filter(
            F.zip_with("ranks", "other.ranks", lambda a, b: a == b), lambda equal: equal
        )
    )
    first_unequal_length = F.expr(f"shiftleft(1L, {_DOUBLINGS_PER_SORT} * agreed)")
    min_remaining = F.least("remaining", "other.remaining")
    pairs = materialize(
        sorted_suffixes.join(predecessors, "place", "left")
        .withColumn("agreed", F.greatest(num_equal_ranks, F.lit(0)))
        .withColumn(
            "at_least",
            F.least(
                min_remaining, F.shiftright(first_unequal_length, _DOUBLINGS_PER_SORT)
            ),
        )
        .withColumn("at_most", F.least(min_remaining, first_unequal_length - 1))
        .withColumn(
            "inherits",
            F.coalesce(F.col("before") == F.col("other.before"), F.lit(False)),
        )
        .withColumns(
            {"other_id": F.col("other.doc_id"), "other_pos": F.col("other.pos")}
        )
        .drop("ranks", "other", "agreed")
    )

    def select_symbols_as(id_col: str, pos_col: str, symbol_col: str) -> DataFrame:
        return sorted_suffixes.selectExpr(
            f"doc_id AS {id_col}",
            f"bigint(pos) AS {pos_col}",
            f"symbol AS {symbol_col}",
        )

    mismatches = (
        pairs.filter("at_least < at_most AND NOT inherits")
        .selectExpr(
            "doc_id",
            "pos",
            "other_id",
            "other_pos",
            "explode(sequence(at_least, at_most - 1)) AS step",
        )
        .selectExpr(
            "doc_id",
            "pos",
            "step",
            "other_id",
            "pos + step AS own_at",
            "other_pos + step AS other_at",
        )
        .join(select_symbols_as("doc_id", "own_at", "own_symbol"), ["doc_id", "own_at"])
        .join(
            select_symbols_as("other_id", "other_at", "other_symbol"),
            ["other_id", "other_at"],
        )
        .filter("own_symbol != other_symbol")
        .groupBy("doc_id", "pos")
        .agg(F.min("step").alias("mismatch"))
    )
    match_end = F.when(
        ~F.col("inherits"), F.col("pos") + F.coalesce("mismatch", "at_most")
    )
    lcp = F.last(match_end, ignorenulls=True).over(segment_window()) - F.col("pos")
    return pairs.join(mismatches, ["doc_id", "pos"], "left").withColumn("lcp", lcp)
