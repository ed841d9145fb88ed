"""Payment method comparison report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tillbook.functions.dates import month_start
from tillbook.functions.money import money_or_zero, percentage
from tillbook.operators.running import exact_median
from tillbook.sources.folders import materialize


def method_comparison(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Return attempts, status counts, amount collected and median time to pay per order month and payment method."""
    is_successful = col("status") == "successful"
    seconds_to_pay = (col("paid_at") - col("order_date")).cast("decimal(18,6)")
    attempts = payments.join(
        orders.select("order_id", "order_date"), "order_id"
    ).select(
        month_start("order_date").alias("month"),
        "method",
        "status",
        "amount",
        when(is_successful, seconds_to_pay).alias("seconds_to_pay"),
    )
    attempts = materialize(attempts)

    outcomes = attempts.groupBy("month", "method").agg(
        count("*").alias("attempts"),
        *(
            count_if(col("status") == status).alias(status)
            for status in ("successful", "failed", "refunded")
        ),
        money_or_zero(F.sum(when(is_successful, col("amount")))).alias("collected_ngn"),
    )
    medians = exact_median(attempts, ["month", "method"], "seconds_to_pay")
    return outcomes.join(medians, ["month", "method"], "left").select(
        *outcomes.columns,
        percentage("successful", "attempts").alias("success_rate_pct"),
        (col("median").cast("double") / 60).alias("median_minutes_to_pay"),
    )
