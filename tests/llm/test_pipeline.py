import pytest

import corpus_pipeline
from tests.llm.corpus import make_docs_df, make_edge_case_df, make_random_text
from threadkin.storage.scratch import materialize

BENCHMARK_SCHEMA = "item_id long, text string"


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    passage = make_random_text(1, 60)
    question = make_random_text(2, 12)
    texts = [
        f"{make_random_text(10, 40)}\n{passage}",
        f"{passage}\n{make_random_text(11, 40)}",
        make_random_text(12, 40).upper(),
        make_random_text(13, 200),
        make_random_text(13, 200),
        make_random_text(13, 200) + " And more.",
        f"{make_random_text(14, 30)} {question}",
        None,
    ]
    spark.createDataFrame([(1, question)], BENCHMARK_SCHEMA).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    docs_df = input_df = make_docs_df(spark, texts).selectExpr(
        "*", "'en' AS lang", "bigint(length(text)) AS n_chars"
    )
    doc_ids_per_stage = []
    for _, stage in corpus_pipeline.STAGES:
        stage_input_df, docs_df = docs_df, materialize(
            stage(spark, docs_df, str(tmp_path))
        )
        assert stage_input_df.dtypes == input_df.dtypes
        doc_ids_per_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert doc_ids_per_stage == [
        [0, 1, 3, 4, 5, 6],
        [0, 1, 3, 5, 6],
        [0, 1, 3, 6],
        [0, 1, 3],
        [0, 1, 3],
    ]
    assert stage_input_df.filter("doc_id = 1").first()[1:] == (
        make_random_text(11, 40),
        "en",
        len(make_random_text(11, 40)),
    )


@pytest.mark.parametrize(
    ("condition", "packed"), [("true", {-5, 7, 8, 99}), ("false", set())]
)
def test_edge_case_rows_and_empty_tables(spark, tmp_path, condition, packed):
    make_edge_case_df(spark).filter(condition).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.createDataFrame([], BENCHMARK_SCHEMA).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == packed
