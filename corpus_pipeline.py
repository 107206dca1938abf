"""From raw documents to packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is written to Parquet and read back
as the next stage's ``docs``, so losing an executor never requires recomputing more than one stage.
All stages except the last return the same columns as ``documents``.

    spark-submit corpus_pipeline.py <directory with documents, benchmark and labels> <output directory>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadkin.llm.blocklist import learn_corpus_blocklist
from threadkin.llm.decontamination import drop_contaminated
from threadkin.llm.frames import read_table
from threadkin.llm.line_dedup import remove_repeated_lines
from threadkin.llm.near_dedup import drop_near_duplicates
from threadkin.llm.packing import pack_documents
from threadkin.llm.quality import filter_by_quality
from threadkin.llm.queries import TRAINING_VOCABULARY
from threadkin.llm.tokenizing import resolve_tokenizer_path
from threadkin.session import start_session
from threadkin.storage.scratch import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply the default quality policy to drop null, empty, junk and (if labels exist) abusive documents."""
    return filter_by_quality(docs, blocked_words=learn_corpus_blocklist(docs, sf_dir))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each repeated passage, drop emptied documents, and recompute ``n_chars``."""
    deduped_df = remove_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% Jaccard similarity on five-word shingles), keeping the lowest ID per group.

    Documents with no words are always kept.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Documents with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into training sequences. A null or empty document counts as one EOS token."""
    return pack_documents(docs, resolve_tokenizer_path(TRAINING_VOCABULARY))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir`` and return the sequence assignment of each retained chunk."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line, writing each stage's result to ``<output>/<stage>.parquet``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, benchmark.parquet and, if any, labels.parquet",
    )
    parser.add_argument("output", help="new folder for the stages' results")
    args = parser.parse_args()
    spark = start_session("corpus-pipeline")
    docs = read_table(spark, args.corpus, "documents")
    for name, stage in STAGES:
        stage(spark, docs, args.corpus).write.parquet(f"{args.output}/{name}.parquet")
        docs = read_table(spark, args.output, name)


if __name__ == "__main__":
    main()
