"""Queries that run each operator with its production parameters, as functions of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``pages``. Queries
write files to scratch storage and report large results, such as ids and payloads, as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadkin.llm import (
    attribution,
    decontamination,
    line_dedup,
    near_dedup,
    packing,
    pii,
    quality,
    sharding,
    token_files,
    warc,
)
from threadkin.llm.blocklist import learn_corpus_blocklist
from threadkin.llm.chosen_path import ChosenPathForest
from threadkin.llm.frames import read_table, text_or_empty
from threadkin.llm.pii_examples import generate_labelled_examples
from threadkin.llm.tokenizing import resolve_tokenizer_path
from threadkin.storage.scratch import materialize, make_scratch_path

NEAR_DUPLICATE_SIMILARITY = 0.85
SHARDS = 8
TRAINING_VOCABULARY = "byte_bpe_50k.json"
EXPORT_VOCABULARY = "word_bpe_49k.json"
EXPORT_END_ID = 2


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its connected component of near-duplicates."""
    return near_dedup.find_near_duplicates(
        read_table(spark, data_dir, "documents"),
        ChosenPathForest(NEAR_DUPLICATE_SIMILARITY),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of eight contiguous shards, balanced by byte size."""
    checksum = F.crc32(text_or_empty().cast("binary")).alias("text_crc32")
    assignments = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), SHARDS, carry=[checksum]
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "start",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each document's tokens into training sequences of 512 to 8,192 tokens."""
    return packing.pack_documents(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(TRAINING_VOCABULARY),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document using regexes and a model trained on the built-in examples."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(spans: Column, kind: str) -> Column:
        return (
            F.size(F.filter(spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    model = pii.train_model(generate_labelled_examples(spark))
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    return pii.find_personal_data(
        read_table(spark, data_dir, "documents"), model
    ).select(
        "doc_id",
        *[count_spans(pattern_spans, kind) for kind in pii.PATTERN_KINDS],
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to entropy-coded files, then read them back and summarize each document."""
    output_dir = make_scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, output_dir, resolve_tokenizer_path(EXPORT_VOCABULARY), EXPORT_END_ID
    )
    decoded = token_files.read_token_files(spark, output_dir)
    return decoded.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's lead sentence and paragraphs."""
    docs = read_table(spark, data_dir, "documents")
    return attribution.count_by_paragraph(
        docs, resolve_tokenizer_path(TRAINING_VOCABULARY)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the benchmark items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.array_join(
            F.transform("spans", lambda span: F.concat_ws(":", span.start, span.end)),
            ",",
        ).alias("spans"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to seekable WARC files, then read them back and summarize each record."""
    output_dir = make_scratch_path(spark, "warc")
    warc.write_archive(read_table(spark, data_dir, "pages"), output_dir)
    records = warc.read_archive(spark, output_dir)
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate multi-line runs and long or frequent lines across documents, keeping the first occurrence."""
    deduplicated = line_dedup.dedup_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.selectExpr(
        "doc_id",
        "text",
        "bigint(size(removed_lines)) AS n_removed",
        "concat_ws(',', removed_lines) AS removed_lines",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize quality metrics for all documents and apply the base and standard policies."""
    docs = read_table(spark, data_dir, "documents")
    metrics = materialize(
        quality.compute_quality_metrics(docs, learn_corpus_blocklist(docs, data_dir))
    )
    results = quality.apply_policy(metrics).withColumn(
        "base_failed", ~quality.BASE.keeps(F.col("failed_bits"))
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(*leading_cols, *results.drop(*leading_cols).columns)
