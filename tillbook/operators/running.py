"""Running totals, ranks and medians for groups of any size.

A window function processes each group in a single task. These operators instead range-partition the rows
into evenly sized slices and apply windows within each slice. Only the aggregates of each slice's first
and last groups are exchanged between slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tillbook.sources.folders import materialize

Measures = Mapping[str, Column | str]

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)
_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


def with_running_aggregates(
    df: DataFrame,
    *,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    sum_before: Measures | None = None,
    max_before: Measures | None = None,
    group_sum: Measures | None = None,
) -> DataFrame:
    """Add aggregates over each row's group, or over the whole DataFrame if ``group_by`` is empty.

    Each of these arguments maps output column names to the expressions to aggregate:

    * ``sum_before``: the sum over preceding rows, 0 for the first row;
    * ``max_before``: the maximum over preceding rows, null for the first row;
    * ``group_sum``: the sum over all rows.

    Rows that tie on ``order_by`` go to the same slice, so its last column should be unique.
    """
    sum_before, max_before, group_sum = (
        sum_before or {},
        max_before or {},
        group_sum or {},
    )
    measures = [
        *((name, value, F.sum, _PRECEDING_ROWS) for name, value in sum_before.items()),
        *((name, value, F.max, _PRECEDING_ROWS) for name, value in max_before.items()),
        *((name, value, F.sum, _ALL_ROWS) for name, value in group_sum.items()),
    ]
    # Range boundaries are sampled, so materialize the slices to keep them identical for both uses below.
    sliced = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    sliced = sliced.withColumn("_group", struct(*group_by or [lit(0)]))

    partial_aggs = sliced.groupBy("_slice", "_group").agg(
        *(agg_fn(value).alias(name) for name, value, agg_fn, _ in measures)
    )
    agg_struct = struct("_group", *sum_before, *max_before, *group_sum)
    boundary_aggs = (
        partial_aggs.groupBy("_slice")
        .agg(
            array_distinct(array(F.min(agg_struct), F.max(agg_struct))).alias("_edges")
        )
        .select("_slice", inline("_edges"))
    )
    cross_slice_window = Window.partitionBy("_group").orderBy("_slice")
    carryover = boundary_aggs.select(
        "_slice",
        "_group",
        *(
            agg_fn(name)
            .over(cross_slice_window.rowsBetween(*frame))
            .alias(f"_carried_{name}")
            for name, _, agg_fn, frame in measures
        ),
    )

    local_window = Window.partitionBy(*group_by, "_slice").orderBy(*order_by)
    # Each slice was written by one task and gets its own partition again; hash partitioning would cause collisions.
    local_aggs = sliced.repartitionById(
        len(sliced.inputFiles()) or 1, "_slice"
    ).withColumns(
        {
            name: agg_fn(value).over(local_window.rowsBetween(*frame))
            for name, value, agg_fn, frame in measures
        }
    )
    # The broadcast side has at most two rows per shuffle partition.
    return local_aggs.join(broadcast(carryover), ["_slice", "_group"], "left").select(
        *df.columns,
        *(
            (zeroifnull(name) + zeroifnull(f"_carried_{name}")).alias(name)
            for name in sum_before
        ),
        *(greatest(name, f"_carried_{name}").alias(name) for name in max_before),
        *(coalesce(f"_carried_{name}", name).alias(name) for name in group_sum),
    )


def value_ranks(df: DataFrame, group_by: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's distinct non-null values with their ``occurrences``, row count ``below`` and group ``total``."""
    counts = (
        df.dropna(subset=value_col)
        .groupBy(*group_by, value_col)
        .agg(count("*").alias("occurrences"))
    )
    return with_running_aggregates(
        counts,
        group_by=group_by,
        order_by=[value_col],
        sum_before={"below": "occurrences"},
        group_sum={"total": "occurrences"},
    )


def exact_median(df: DataFrame, group_by: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's exact ``median``. Spark's built-in aggregate would buffer a whole group in one task."""
    covers_midpoint = expr("2 * below <= total AND 2 * (below + occurrences) >= total")
    middle_values = value_ranks(df, group_by, value_col).where(covers_midpoint)
    return middle_values.groupBy(*group_by).agg(avg(value_col).alias("median"))


def as_of_join(
    events: DataFrame, history: DataFrame, *, event_time: str, event_id: str, since: str
) -> DataFrame:
    """Join each event to the latest history row whose ``since`` is at or before the event time.

    ``history`` must have one row per ``since``; events before its first row get nulls. Both inputs are
    unioned and sorted into one timeline, so the cost scales with the sum of their sizes, not the product.
    """
    timeline = history.select(
        col(since).alias(event_time),
        struct(since, *history.drop(since).columns).alias("_state"),
    )
    timeline = timeline.unionByName(events, allowMissingColumns=True)
    # History rows have a null event id and nulls sort first, so they precede events with the same timestamp.
    forward_filled = with_running_aggregates(
        timeline, order_by=[event_time, event_id], max_before={"_current": "_state"}
    )
    return forward_filled.where(col("_state").isNull()).select(
        *events.columns, "_current.*"
    )
