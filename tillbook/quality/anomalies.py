"""Anomaly detection for stored data that passes all constraints: likely duplicates, outliers and stale tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    datediff,
    lit,
    sort_array,
    unix_date,
    when,
    zeroifnull,
)

from tillbook.functions.dates import to_day, to_utc_ntz
from tillbook.functions.money import median_of_sorted
from tillbook.models.orders import build_order_fact_batch
from tillbook.operators.relational import join_skewed_summary
from tillbook.operators.running import exact_median
from tillbook.schemas import (
    CUSTOMERS,
    EXCHANGE_RATES,
    MARKETING_SPEND,
    ORDERS,
    PAYMENTS,
    Table,
)
from tillbook.sources.folders import materialize

# Event time column of each table. Products and order lines have none.
EVENT_TIME_COLUMNS = {
    CUSTOMERS: "signup_date",
    ORDERS: "order_date",
    PAYMENTS: "paid_at",
    MARKETING_SPEND: "spend_date",
    EXCHANGE_RATES: "fetched_at",
}

_CURRENCY_PAIR_COLUMNS = ["base_currency", "quote_currency"]


def find_duplicate_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return orders that have the same customer and timestamp as an order with a lower id, with their totals.

    These were probably entered twice, and every mart counts them as separate purchases.
    """
    dedup_key = ["customer_id", "order_date"]
    counts = orders.groupBy(*dedup_key).agg(
        F.min("order_id").alias("first_order_id"), count("*").alias("copies")
    )
    duplicates = materialize(
        join_skewed_summary(orders, counts.where("copies > 1"), dedup_key).where(
            "order_id > first_order_id"
        )
    )
    with_totals = duplicates.join(
        build_order_fact_batch(duplicates, lines).select("order_id", "order_total_ngn"),
        "order_id",
    )
    return with_totals.select(
        *orders.columns, "order_total_ngn", "first_order_id", "copies"
    )


def find_rate_outliers(
    rates: DataFrame, factor: int = 3, window_days: int = 7
) -> DataFrame:
    """Return rates that are non-positive, or more than ``factor`` times above or below their currency pair's baseline.

    The baseline, ``usual_rate``, is the rolling median of daily medians over ``window_days`` days on either side,
    so it is robust to heavy duplication or a full day of bad data. It is null on days with no positive rate.
    """
    with_day = rates.withColumn("day", to_utc_ntz("fetched_at").cast("date"))
    daily_medians = exact_median(
        with_day.where("rate > 0"), [*_CURRENCY_PAIR_COLUMNS, "day"], "rate"
    )
    # Each currency pair has one row per day here, which bounds both the window partition and the collected array.
    window = (
        Window.partitionBy(*_CURRENCY_PAIR_COLUMNS)
        .orderBy(unix_date("day"))
        .rangeBetween(-window_days, window_days)
    )
    windowed = daily_medians.withColumn(
        "medians", sort_array(collect_list("median").over(window))
    )
    baseline = windowed.select(
        *_CURRENCY_PAIR_COLUMNS,
        "day",
        median_of_sorted("medians").cast("decimal(16,8)").alias("usual_rate"),
    )

    is_outlier = (
        f"rate <= 0 OR rate > {factor} * usual_rate OR {factor} * rate < usual_rate"
    )
    outliers = join_skewed_summary(
        with_day, baseline, [*_CURRENCY_PAIR_COLUMNS, "day"], "left"
    ).where(is_outlier)
    return outliers.select(*rates.columns, "usual_rate")


def compute_freshness(df: DataFrame, table: Table, as_of: date) -> DataFrame:
    """Return one row of freshness and date completeness metrics for a table, used to detect stalled feeds.

    Rows dated after ``as_of`` are counted separately, so that a mistyped year cannot make a table look fresh.
    """
    column = EVENT_TIME_COLUMNS[table]
    day = (
        to_utc_ntz(column).cast("date")
        if dict(df.dtypes)[column] == "timestamp"
        else to_day(column)
    )
    counts = (
        df.groupBy(day.alias("day"))
        .count()
        .withColumn("past_day", when(col("day") <= as_of, col("day")))
    )
    first_day = F.min("past_day")
    last_day = F.max("past_day")
    return counts.agg(
        lit(table.name).alias("table_name"),
        lit(column).alias("column_name"),
        first_day.alias("first_day"),
        last_day.alias("last_day"),
        datediff(lit(as_of), last_day).alias("days_behind"),
        (datediff(last_day, first_day) + 1 - count("past_day")).alias("missing_days"),
        zeroifnull(F.sum(when(col("day") > as_of, col("count")))).alias("future_rows"),
    )
