"""Marketing reports: channel efficiency, monthly return on spend and spend anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count_distinct,
    count_if,
    size,
    sort_array,
    unix_date,
    zeroifnull,
)

from tillbook.functions.dates import month_start
from tillbook.functions.money import median_of_sorted, money_or_zero, rounded_ratio
from tillbook.models.marts import spend_efficiency_metrics


def channel_efficiency(spend: DataFrame) -> DataFrame:
    """Aggregate staged spend into campaign count, spend, unit costs and conversion rate per channel."""
    return spend.groupBy("channel").agg(
        count_distinct("campaign_id").alias("campaigns"), *spend_efficiency_metrics()
    )


def return_by_month(spend: DataFrame, order_fact: DataFrame) -> DataFrame:
    """Compare monthly staged spend with revenue and first-time buyers. Orders are not attributed to campaigns."""
    customer_months = order_fact.groupBy(
        "customer_id", month_start("order_date").alias("month")
    ).agg(F.sum("order_total_ngn").alias("revenue"))
    # Compute revenue and new buyers in one pass over the orders; a customer has at most one row per month here.
    is_first_month = col("month") == F.min("month").over(
        Window.partitionBy("customer_id")
    )
    monthly_revenue = (
        customer_months.withColumn("is_first", is_first_month)
        .groupBy("month")
        .agg(
            F.sum("revenue").alias("revenue"), count_if("is_first").alias("new_buyers")
        )
    )
    monthly_spend = spend.groupBy(month_start("spend_date").alias("month")).agg(
        F.sum("marketing_spend_ngn").alias("spend")
    )
    monthly_totals = monthly_spend.join(monthly_revenue, "month", "full").select(
        "month",
        money_or_zero("spend").alias("spend_ngn"),
        money_or_zero("revenue").alias("revenue_ngn"),
        zeroifnull("new_buyers").alias("new_buyers"),
    )
    return monthly_totals.withColumns(
        {
            "revenue_per_spend": rounded_ratio("revenue_ngn", "spend_ngn"),
            "cost_per_new_buyer": rounded_ratio("spend_ngn", "new_buyers"),
        }
    )


def spend_spikes(
    raw_spend: DataFrame, lookback_days: int = 14, min_history: int = 5, factor: int = 3
) -> DataFrame:
    """Return campaign days whose spend exceeds ``factor`` times the median of the preceding ``lookback_days``.

    The median must be positive. A campaign has one row per day, which bounds both its window partition and
    each row's history array.
    """
    lookback_window = (
        Window.partitionBy("campaign_id")
        .orderBy(unix_date("spend_date"))
        .rangeBetween(-lookback_days, -1)
    )
    base_cols = ["campaign_id", "spend_date", "amount_ngn"]
    with_history = raw_spend.select(
        *base_cols, collect_list("amount_ngn").over(lookback_window).alias("history")
    )
    # The minimum is a lower bound on the median, so this prefilter drops most rows without sorting their history.
    candidates = with_history.where(
        (size("history") >= max(min_history, 1))
        & (col("amount_ngn") > array_min("history") * factor)
    )
    sorted_history = candidates.select(
        *base_cols,
        size("history").alias("history_days"),
        sort_array("history").alias("history"),
    )
    with_median = sorted_history.select(
        *base_cols,
        "history_days",
        median_of_sorted("history").cast("decimal(13,3)").alias("median_amount_ngn"),
    )
    median_amount = col("median_amount_ngn")
    return with_median.where(
        (median_amount > 0) & (col("amount_ngn") > median_amount * factor)
    )
