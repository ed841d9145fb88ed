"""Convert raw documents to token ids: filter by quality, deduplicate lines and documents, decontaminate and tokenise.

Each stage takes (spark, docs, data directory) and processes the full output of the previous stage.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from tillbook.llm import (
    decontamination,
    jaccard_join,
    line_dedup,
    quality_rules,
    queries,
)
from tillbook.sources.folders import materialize_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules calibrated on the labels. Null and empty texts are dropped."""
    return quality_rules.filter_by_quality(docs, queries.read(spark, sf_dir, "labels"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping each only in the first document that contains it, and update ``n_chars``.

    No rows are dropped. The text becomes empty if it was null or all of its lines were removed.
    """
    deduped_df = line_dedup.dedupe_lines(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("row"))
    )
    updated_columns = {"text": col("text"), "n_chars": length("text").cast("bigint")}
    return deduped_df.select(
        *(
            updated_columns.get(name, col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group; see :func:`jaccard_join.drop_near_duplicates`."""
    return jaccard_join.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item or a verbatim passage from one.

    Line deduplication may leave only a passage of an item. Null and empty texts never match.
    """
    return decontamination.drop_contaminated(
        docs, queries.read(spark, sf_dir, "benchmark")
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece ``ids`` with digests of the ids and the decoded text. A null text has no ids."""
    return queries.encode_and_decode(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentence_pieces", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared scratch space as Parquet.

    Every stage except the last preserves its input columns, including any extra ones. Empty input yields empty output.
    """
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
