"""Learn the blocklist for the ``blocked_words`` quality rule from labeled documents in any language."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadkin.llm.frames import read_table, select_texts
from threadkin.storage.files import HadoopFileSystem
from threadkin.storage.scratch import materialize

MAX_EXAMPLES = 5000

# Thresholds for blocking a word: its share of toxic examples, its toxic-to-clean lift, and its share of clean examples.
_MIN_TOXIC_SHARE = 0.005
_MIN_LIFT = 20
_MAX_CLEAN_SHARE = 0.001

# The number of toxic examples required by _MIN_TOXIC_SHARE is clamped to this range.
_MIN_SUPPORT = 2
_HIGH_SUPPORT = 5


def learn_blocked_words(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> list[str]:
    """Return the words that occur almost exclusively in documents labeled ``toxic``, most frequent first.

    At most ``max_examples`` labels are sampled by hash, and identical examples are deduplicated. Null IDs and
    labels are ignored. The result is empty unless there are both toxic and clean examples.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    sample = valid_labels.orderBy(F.xxhash64("doc_id"), "toxic").limit(max_examples)
    examples = materialize(
        select_texts(docs)
        .join(F.broadcast(sample), "doc_id")
        .select("text", "toxic")
        .distinct()
    )
    count_exprs = F.count_if("toxic").alias("in_toxic"), F.count_if(
        ~F.col("toxic")
    ).alias("in_clean")
    num_toxic, num_clean = examples.agg(*count_exprs).first()
    min_support = min(
        max(math.ceil(_MIN_TOXIC_SHARE * num_toxic), _MIN_SUPPORT), _HIGH_SUPPORT
    )
    blocked_words = (
        examples.select(
            "toxic",
            F.explode(F.array_distinct(_extract_words(F.col("text")))).alias("word"),
        )
        .groupBy("word")
        .agg(*count_exprs)
        .filter(
            (F.col("in_toxic") >= min_support)
            & (F.col("in_clean") <= _MAX_CLEAN_SHARE * num_clean)
        )
        .filter(
            F.col("in_toxic") * (num_clean + 1)
            >= _MIN_LIFT * num_toxic * (F.col("in_clean") + 1)
        )
    )
    return [
        row.word for row in blocked_words.orderBy(F.desc("in_toxic"), "word").collect()
    ]


def learn_corpus_blocklist(docs: DataFrame, data_dir: str) -> list[str]:
    """Run ``learn_blocked_words`` on the ``labels`` table in ``data_dir``, or return an empty list if it is missing."""
    spark = docs.sparkSession
    has_labels = HadoopFileSystem(spark, str(data_dir)).exists(
        f"{data_dir}/labels.parquet"
    )
    return (
        learn_blocked_words(docs, read_table(spark, data_dir, "labels"))
        if has_labels
        else []
    )


def count_blocked_words(text: Column, blocklist: Sequence[str]) -> Column:
    """Count occurrences of ``blocklist`` words in ``text``, ignoring case and surrounding punctuation."""
    if not blocklist:
        return F.lit(0)
    return F.size(
        F.filter(
            _extract_words(text),
            lambda token: token.isin([word.lower() for word in blocklist]),
        )
    )


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)
