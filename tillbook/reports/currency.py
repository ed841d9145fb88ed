"""Exchange rate reports: deduplicated history, a daily rate calendar and order currency conversion.

When rows share a currency pair and timestamp, the one with the highest id is the latest correction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    expr,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    zeroifnull,
)

from tillbook.functions.dates import to_utc_ntz
from tillbook.functions.money import percent_change, rounded_ratio
from tillbook.operators.relational import latest_per_key
from tillbook.operators.running import as_of_join

_CURRENCY_PAIR_COLUMNS = ["base_currency", "quote_currency"]


def latest_observations(rates: DataFrame) -> DataFrame:
    """Return the latest row per currency pair and timestamp; ``distinct_rates`` above 1 indicates a correction."""
    grouped = rates.groupBy(*_CURRENCY_PAIR_COLUMNS, "fetched_at").agg(
        F.max(struct("id", "rate", "source")).alias("latest"),
        count("*").alias("observations"),
        count_distinct("rate").alias("distinct_rates"),
    )
    return grouped.select(
        *_CURRENCY_PAIR_COLUMNS,
        "fetched_at",
        "latest.*",
        "observations",
        "distinct_rates",
    )


def rate_calendar(rates: DataFrame) -> DataFrame:
    """Return the closing rate per currency pair and UTC day, forward-filling days with no positive rate."""
    daily_closes = (
        rates.where("rate > 0")
        .groupBy(
            *_CURRENCY_PAIR_COLUMNS,
            to_utc_ntz("fetched_at").cast("date").alias("observed_on"),
        )
        .agg(
            count("*").alias("seen"),
            max_by("rate", struct("fetched_at", "id")).alias("closing_rate"),
        )
    )
    # Each pair now has at most one row per day, regardless of polling frequency.
    pair_window = Window.partitionBy(*_CURRENCY_PAIR_COLUMNS).orderBy("observed_on")
    intervals = daily_closes.withColumns(
        {
            "previous_close": lag("closing_rate").over(pair_window),
            "gap_days": zeroifnull(
                datediff(lead("observed_on").over(pair_window), "observed_on") - 1
            ),
        }
    )
    daily_rates = intervals.withColumn(
        "age_days", explode(sequence(lit(0), "gap_days"))
    )
    return daily_rates.select(
        *_CURRENCY_PAIR_COLUMNS,
        date_add("observed_on", "age_days").alias("rate_date"),
        expr("if(age_days = 0, seen, 0)").alias("observations"),
        "closing_rate",
        "age_days",
        percent_change(
            "closing_rate", expr("if(age_days = 0, previous_close, closing_rate)")
        ).alias("change_pct"),
    )


def convert_orders(
    order_fact: DataFrame, rates: DataFrame, currency: str = "USD"
) -> DataFrame:
    """Convert each order total to ``currency`` using the latest positive NGN rate as of the order time."""
    valid_rates = rates.where(
        (col("base_currency") == currency) & expr("quote_currency = 'NGN' AND rate > 0")
    )
    rate_history = valid_rates.select(
        to_utc_ntz("fetched_at").alias("known_since"),
        col("id").alias("rate_id"),
        "rate",
    )
    orders = order_fact.select("order_id", "order_date", "order_total_ngn")
    orders_with_rates = as_of_join(
        orders,
        latest_per_key(rate_history, ["known_since"], ["rate_id"]),
        event_time="order_date",
        event_id="order_id",
        since="known_since",
    )
    converted_total = rounded_ratio("order_total_ngn", "rate").alias(
        f"order_total_{currency.lower()}"
    )
    return orders_with_rates.select(*orders.columns, "rate_id", "rate", converted_total)
