"""Non-additive metrics, estimated from mergeable sketches of bounded size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lag,
    percentile_approx,
    zeroifnull,
)

from tillbook.functions.dates import to_day, month_start
from tillbook.operators.calendar import fill_missing_dates

# 2^14 registers make a sketch of at most 16 KB with a standard error of 0.8%.
_SKETCH_BITS = 14
# Limits the relative rank error of each quantile to 1/10,000.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50_ngn": 0.5, "p90_ngn": 0.9, "p99_ngn": 0.99}


def _approx_distinct_count(column: str) -> Column:
    return hll_sketch_estimate(hll_sketch_agg(column, _SKETCH_BITS))


def daily_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Return the order count and a HyperLogLog sketch of customer IDs (``buyers``) per day."""
    return orders.groupBy(to_day("order_date").alias("day")).agg(
        count("*").alias("total_orders"),
        hll_sketch_agg("customer_id", _SKETCH_BITS).alias("buyers"),
    )


def buyers_per_period(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches to exact order counts and approximate distinct buyers per day, month, year and overall."""
    periods = sketches.selectExpr(
        "*",
        "stack(4, 'day', day, 'month', trunc(day, 'month'), 'year', trunc(day, 'year'), 'all', NULL) AS (grain, start)",
    )
    return (
        periods.groupBy("grain", "start")
        .agg(
            coalesce("start", F.min("day")).alias("period_start"),
            F.sum("total_orders").alias("total_orders"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("unique_customers"),
        )
        .drop("start")
    )


def rolling_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate trailing 30-day and 90-day distinct buyers for every day from the first order to the last."""
    # The unpartitioned windows hold one row per day. Reusing three 30-day sketches for 90 days avoids most merges.
    day_window = Window.orderBy("day")
    daily = fill_missing_dates(sketches, "day")
    daily = daily.withColumn(
        "span", hll_union_agg("buyers").over(day_window.rowsBetween(-29, 0))
    )
    daily = daily.withColumn("buyers_30d", hll_sketch_estimate("span"))
    # A union of zero sketches has a different lgConfigK, so replace each empty 30-day sketch with a non-empty one.
    sketches_30d = [
        lag(expr("if(buyers_30d > 0, span, NULL)"), offset).over(day_window)
        for offset in (0, 30, 60)
    ]
    sketch_90d = reduce(
        hll_union, (coalesce(sketch, *sketches_30d) for sketch in sketches_30d)
    )
    return daily.select(
        col("day").alias("activity_date"),
        zeroifnull("total_orders").alias("total_orders"),
        "buyers_30d",
        zeroifnull(hll_sketch_estimate(sketch_90d)).alias("buyers_90d"),
    )


def order_value_quantiles(order_fact: DataFrame) -> DataFrame:
    """Return the exact min and max order value and the approximate 50th, 90th and 99th percentiles per month."""
    monthly_stats = order_fact.groupBy(month_start("order_date").alias("month")).agg(
        count("*").alias("total_orders"),
        F.min("order_total_ngn").alias("min_ngn"),
        percentile_approx(
            "order_total_ngn", list(_QUANTILES.values()), _QUANTILE_ACCURACY
        ).alias("quantiles"),
        F.max("order_total_ngn").alias("max_ngn"),
    )
    # Clamp to the exact min and max: percentile_approx uses doubles, which lose precision on very large totals.
    clamped_exprs = (
        f"least(greatest(quantiles[{i}], min_ngn), max_ngn) AS {name}"
        for i, name in enumerate(_QUANTILES)
    )
    return monthly_stats.selectExpr(
        "month", "total_orders", "min_ngn", *clamped_exprs, "max_ngn"
    )


def category_reach(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the exact line count and approximate distinct order and buyer counts per category and month."""
    order_months = orders.select(
        "order_id", "customer_id", month_start("order_date").alias("month")
    )
    sales = lines.join(products.select("product_id", "category"), "product_id").join(
        order_months, "order_id"
    )
    return sales.groupBy("category", "month").agg(
        count("*").alias("line_count"),
        _approx_distinct_count("order_id").alias("number_of_orders"),
        _approx_distinct_count("customer_id").alias("unique_customers"),
    )
