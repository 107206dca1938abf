"""Deduplicate repeated runs of lines using a suffix array over line ids.

A run qualifies if it has at least ``min_lines`` lines, or is a single line with at least ``min_words``
words or ``min_copies`` occurrences in the corpus. An isolated line that is both short and rare, such as
a heading that two documents share by chance, is kept. Lines are trimmed before comparison, and blank
lines are attached to the preceding line. Occurrences are ordered by ``doc_id`` and then by position, so
repeats within a document are also removed, and the first occurrence of every line is always kept.

Only built-in Spark functions are used. Texts are read twice and only line digests are sorted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadkin.llm.frames import broadcast_if_small, let, deduplicate_by_id
from threadkin.llm.suffix_array import segment_window, build_suffix_array
from threadkin.operators.joins import lookup_join
from threadkin.operators.ranking import with_running_totals
from threadkin.storage.scratch import materialize

MIN_LINES = 2
MIN_WORDS = 5
MIN_COPIES = 5

_WHITE_SPACE = " \t\n\v\f\r"


def find_repeated_runs(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
    min_copies: int = MIN_COPIES,
) -> DataFrame:
    """Return maximal repeated runs: ``doc_id`` and ``first_line`` of the first occurrence, ``n_lines`` and ``copies``.

    A run extends in both directions for as long as all its occurrences match.
    """
    _, intervals = _lcp_intervals(
        deduplicate_by_id(docs), min_lines, min_words, min_copies
    )
    runs = intervals.filter("left_maximal").selectExpr(
        "first.doc_id", "first.pos AS first_line", "n_lines", "copies"
    )
    return runs.distinct()


def dedup_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
    min_copies: int = MIN_COPIES,
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text`` and the zero-based ``removed_lines`` for each document.

    Texts with no lines removed, including null and empty ones, are unchanged. Texts with every line
    removed become blank. There is no limit on text length. Null ids are dropped and duplicate ids count
    once (see ``deduplicate_by_id``). Other columns are ignored, and an empty input produces no rows.
    """
    return _apply_line_dedup(docs, min_lines, min_words, min_copies).select(
        "row.doc_id", "text", "removed_lines"
    )


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
    min_copies: int = MIN_COPIES,
) -> DataFrame:
    """Replace ``text`` with the result of ``dedup_lines`` and drop rows that had every line removed."""
    cleaned = _apply_line_dedup(docs, min_lines, min_words, min_copies).filter(
        "NOT emptied"
    )
    return cleaned.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _apply_line_dedup(
    docs: DataFrame, min_lines: int, min_words: int, min_copies: int
) -> DataFrame:
    docs = deduplicate_by_id(docs)
    removals = materialize(
        _find_lines_to_remove(*_lcp_intervals(docs, min_lines, min_words, min_copies))
    )
    removals = broadcast_if_small(removals, 4 * F.size("removed_lines"))
    removed_lines = F.col("removed_lines")
    text = F.col("row.text")

    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_lines
        )
        return F.array_join(
            F.transform(remaining_positions, lambda pos: lines[pos]), "\n"
        )

    def build_result(cleaned_text: Column) -> Column:
        return F.struct(
            cleaned_text.alias("text"),
            (removed_lines.isNotNull() & ~cleaned_text.rlike(r"\S")).alias("emptied"),
        )

    new_text = F.when(removed_lines.isNull(), text).otherwise(
        let(_split_lines(text), join_remaining_lines)
    )
    return (
        docs.select("doc_id", F.struct("*").alias("row"))
        .join(removals, "doc_id", "left")
        .select("row", removed_lines, F.inline(F.array(let(new_text, build_result))))
        .withColumn("removed_lines", F.coalesce(removed_lines, F.array()))
    )


def _split_lines(text: Column) -> Column:
    """Split only before non-blank lines. Joining the parts with newlines restores the original text."""
    return F.split(text, r"\n(?=[^\S\n]*+\S)")


def _build_segments(
    docs: DataFrame, min_lines: int, min_words: int, min_copies: int
) -> DataFrame:
    """Encode the corpus as sequences of line ids, in the format that ``build_suffix_array`` expects.

    A line that occurs once cannot be part of a repeat, so unique lines only act as segment boundaries.
    """
    trimmed_line = F.btrim("line", F.lit(_WHITE_SPACE))
    lines = materialize(
        docs.select(
            "doc_id", F.posexplode(_split_lines(F.col("text"))).alias("pos", "line")
        )
        .filter(F.col("line").rlike(r"\S"))
        .withColumn("digest", F.unhex(F.md5(trimmed_line)))
        .withColumn("is_long", F.col("line").rlike(rf"\A(?:\s*+\S++){{{min_words}}}+"))
        .drop("line")
    )
    repeated_lines = (
        lines.groupBy("digest")
        .count()
        .filter("count > 1")
        .sortWithinPartitions("digest")
    )
    line_ids = repeated_lines.select(
        "digest", "count", F.monotonically_increasing_id().alias("symbol")
    )

    doc_window = Window.partitionBy("doc_id").orderBy("pos")
    full_segment_window = Window.partitionBy("doc_id", "segment")
    return materialize(
        lookup_join(lines, line_ids, "digest")
        .select(
            "doc_id",
            "pos",
            "symbol",
            (F.col("is_long") | (F.col("count") >= min_copies)).alias("counts_alone"),
        )
        .withColumn("segment", F.col("pos") - F.row_number().over(doc_window))
        .withColumns(
            {
                "length": F.count("*").over(full_segment_window),
                "remaining": F.max("pos").over(full_segment_window) - F.col("pos") + 1,
                "any_counts": F.max("counts_alone").over(full_segment_window),
                "before": F.lag("symbol").over(segment_window()),
            }
        )
        .filter(F.col("any_counts") | (F.col("length") >= min_lines))
        .drop("any_counts")
    )


def _lcp_intervals(
    docs: DataFrame, min_lines: int, min_words: int, min_copies: int
) -> tuple[DataFrame, DataFrame]:
    """Return the suffixes with their ``interval``, and the intervals where several start with the same qualifying run.

    An interval extends while the longest common prefix (LCP) is at least the qualifying length, and its minimum
    LCP is the run length. A suffix whose first line qualifies on its own appears twice: in the interval for all
    occurrences of that line, and in the nested interval whose suffixes share ``min_lines`` lines.
    """
    if min(min_lines, min_words, min_copies) < 1:
        raise ValueError("min_lines, min_words and min_copies must be positive")
    starts_interval = (F.col("lcp") < min_lines).alias("opens")
    suffixes = build_suffix_array(
        _build_segments(docs, min_lines, min_words, min_copies)
    )
    suffixes = materialize(
        suffixes.select(
            "doc_id",
            "pos",
            "symbol",
            "counts_alone",
            "before",
            "place",
            "lcp",
            starts_interval,
        )
    )
    suffixes = materialize(
        with_running_totals(
            suffixes, [], ["place"], interval=F.col("opens").cast("long")
        ).drop("place")
    )
    # Use negative ids for single-line intervals to avoid collisions with the other interval ids.
    single_lines = suffixes.filter("counts_alone").withColumns(
        {"opens": F.col("lcp") < 1, "interval": -1 - F.col("symbol")}
    )
    suffixes = suffixes.unionByName(single_lines).drop("symbol", "counts_alone")
    intervals = suffixes.groupBy("interval").agg(
        F.count("*").alias("copies"),
        F.min(F.when(~F.col("opens"), F.col("lcp"))).alias("n_lines"),
        F.min(F.struct("doc_id", "pos")).alias("first"),
        (
            (F.count("before") < F.count("*")) | (F.min("before") < F.max("before"))
        ).alias("left_maximal"),
    )
    return suffixes, intervals.filter("copies > 1")


def _find_lines_to_remove(suffixes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the line positions in each document that are covered by a later occurrence of a run.

    Each such line starts a suffix itself, so it already has a row in ``suffixes``.
    """
    is_duplicate = F.struct("doc_id", "pos") != F.col("first")
    doc_window = Window.partitionBy("doc_id").orderBy("pos")
    return (
        lookup_join(
            suffixes,
            intervals.select("interval", "first", "n_lines"),
            "interval",
            "left",
        )
        .select(
            "doc_id",
            "pos",
            F.when(is_duplicate, F.col("pos") + F.col("n_lines")).alias("run_end"),
        )
        .withColumn("covered_to", F.max("run_end").over(doc_window))
        .filter("pos < covered_to")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("pos")).alias("removed_lines"))
    )
