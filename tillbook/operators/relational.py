"""Upserts, deduplication and other small relational helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit, max_by, struct, when
from pyspark.sql.types import StructType


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_row = lit(None).cast(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return spark.range(1).select(null_row.alias("row")).select("row.*").limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row for each key by ``order_by``, preserving nulls in its other columns.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_cols = [column for column in df.columns if column not in keys]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*df.columns)


def upsert_by_key(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``target`` with new keys inserted and matching rows fully replaced. ``updates`` must have unique keys."""
    return (
        target.join(updates, list(keys), "left_anti")
        .unionByName(updates)
        .select(*target.columns)
    )


def join_skewed_summary(
    df: DataFrame, summary: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a summary that was just aggregated on the join key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, but an
    aggregate on the join key would reuse its existing partitioning. Rebalancing the summary re-enables
    the split. A summary that turns out to be small is still broadcast.
    """
    return df.join(summary.hint("rebalance"), keys, how)


def pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression, such as text parsing, so that downstream filters do not re-evaluate it.

    Predicate pushdown moves a filter below a projection and inlines the projected expression at every
    reference, but it cannot do so through a generator. Use at most one barrier per projection.
    """
    return explode(array(expr))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on several expensive columns without re-evaluating them; see :func:`pushdown_barrier`."""
    return df.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )
