"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadkin.storage.scratch import materialize

# Column names the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "size",
    "start",
    "pos",
    "line",
    "kept",
    "root",
    "n_words",
    "n_tokens",
    "spans",
    "count",
    "file",
)


def make_random_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices("abcdefghiklmnoprstuéß", k=rng.randint(2, 9)))
            for _ in range(n_words)
        )
        + "."
    )


def make_docs_df(
    spark: SparkSession, texts: Iterable[str | None] | dict[int, str | None]
) -> DataFrame:
    rows = list(texts.items() if isinstance(texts, dict) else enumerate(texts))
    random.Random(0).shuffle(rows)
    return _make_docs_df_from_rows(spark, rows)


def _make_docs_df_from_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    doc_ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return materialize(
        spark.createDataFrame(pa.table({"doc_id": doc_ids, "text": texts})).coalesce(3)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\n",
    "one",
    "Tabs\tand\x0bodd\x0cspaces or wide  ones \n\n  too\r\n",
    "ÉCOLE école İstanbul ΟΔΟΣ é ́x 漢字かな 🙂🙂 <|endoftext|> it's\x00nul",
    "x" * 30_000,
    make_random_text(1, 30_000),
    make_random_text(2, 60),
    make_random_text(2, 60),
]

# The edge-case texts plus a null ID, a duplicate row, and a duplicate ID with different texts.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, make_random_text(3, 30)),
    *[(-5, make_random_text(4, 30))] * 2,
    (99, "a"),
    (99, "b " + make_random_text(5, 30)),
]

# The same rows as seen by operators keyed on doc_id: null IDs dropped, one text per ID.
EDGE_CASE_TEXTS_BY_ID = {
    doc_id: text for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
}


def make_edge_case_df(spark: SparkSession) -> DataFrame:
    docs = _make_docs_df_from_rows(spark, EDGE_CASE_ROWS)
    return docs.withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS}
        | {"lang": F.lit(None).cast("string")}
    )
