"""Queries that apply each text operator to a full table in a data directory.

Where an operator returns texts, ids or files, its query reports counts and SHA-256 digests of them, so that two runs
can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    lit,
    raise_error,
    sha2,
    size,
    transform,
    when,
)

from tillbook.llm import (
    chat_formatting,
    decontamination,
    jaccard_join,
    language_model,
    license_scan,
    line_dedup,
    pii,
    pii_patterns,
    quality_rules,
    sentence_pieces,
    warc,
)
from tillbook.sources.folders import create_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table: ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on the corpus with a seventh held out."""
    docs = read(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = language_model.train(
        docs.where(~held_out), create_scratch_folder(spark, "language-model")
    )
    return language_model.score(model, docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        expr("pow(10, -score / n_tokens) AS perplexity"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard_join.find_similar_components(read(spark, data_dir, "documents"))


def sentence_piece_digests(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its token ids and decoded text."""
    return encode_and_decode(read(spark, data_dir, "documents"), model_file).drop("ids")


def encode_and_decode(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Return the :func:`sentence_piece_digests` columns plus ``ids``. Defaults to the model in ``$TOKENIZER_DIR``."""
    model_file = model_file or f"{os.environ['TOKENIZER_DIR']}/{PIECE_MODEL}"
    return sentence_pieces.encode(docs, model_file, decoded=True).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
        "ids",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, with cutoffs calibrated per language on the labels."""
    assessed = quality_rules.assess_quality(
        read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return assessed.select(
        "doc_id", *metric_cols, "base_failed", "kept", failed_rules, "risk_bound"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses named or quoted in each document."""
    return license_scan.scan_licenses(read(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the regex matches."""
    docs = read(spark, data_dir, "documents")

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("pattern_spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return pii.detect_pii(docs, pii.bootstrap_tagger(docs)).select(
        "doc_id",
        *map(count_spans, pii_patterns.KINDS),
        sha2(format_spans(col("pattern_spans")), 256).alias("base_sha256"),
        format_spans(concat("pattern_spans", "model_spans")).alias("spans"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in ``output_dir`` or a scratch directory, and return the records read back.

    Fails if any bytes of the newly written archives are quarantined.
    """
    output_dir = output_dir or create_scratch_folder(spark, "archives")
    warc.write_archives(read(spark, data_dir, "pages"), output_dir)
    corruption_error = raise_error(
        concat_ws(" ", "problem", lit("in"), "file", lit("at byte"), "offset")
    )
    record_type = (
        when(col("problem").isNull(), col("record_type"))
        .otherwise(corruption_error)
        .alias("record_type")
    )
    records = warc.read_archives(spark, output_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", record_type, "refers_to"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents and return per-document line counts and a digest of the remaining text."""
    deduplicated = line_dedup.dedupe_lines(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order, or a passage from one."""
    return decontamination.flag_contaminated(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as one masked training sample per participant."""
    return chat_formatting.rotate_perspectives(read(spark, data_dir, "conversations"))
