"""Customer reports: segments, segment migration, cohorts, order sequences, RFM scores and identity resolution."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    concat,
    count,
    date_add,
    datediff,
    explode,
    expr,
    first,
    lag,
    last_day,
    lead,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from tillbook.functions.dates import to_day, month_start, month_diff
from tillbook.functions.money import safe_mean, money_or_zero, percentage
from tillbook.functions.text import normalise_text
from tillbook.models.marts import (
    NON_BUYER_SEGMENT,
    SEGMENT_RULES,
    aggregate_customer_orders,
    days_since,
    assign_segment,
)
from tillbook.operators.components import connected_components
from tillbook.operators.relational import join_skewed_summary
from tillbook.operators.running import value_ranks, with_running_aggregates
from tillbook.sources.folders import materialize

_SCORE_LEVELS = 5
# The metric ranked for each score, signed so that higher is better.
_SCORE_EXPRESSIONS = {
    "r_score": "-recency_days",
    "f_score": "frequency",
    "m_score": "monetary_value_ngn",
}


def segment_summary(customer_360: DataFrame, as_of: date) -> DataFrame:
    """Aggregate customers, orders and lifetime value per segment, with non-buyers as a separate segment."""
    order_count = col("total_orders")
    segment = when(order_count == 0, NON_BUYER_SEGMENT).otherwise(
        assign_segment(days_since("last_order_date", as_of), order_count)
    )
    customer_count = count("*")
    total_value = F.sum("lifetime_value_ngn")
    return customer_360.groupBy(segment.alias("customer_segment")).agg(
        customer_count.alias("customers"),
        F.sum(order_count).alias("total_orders"),
        total_value.alias("lifetime_value_ngn"),
        safe_mean(total_value, customer_count).alias("average_lifetime_value_ngn"),
    )


def cohort_retention(order_fact: DataFrame) -> DataFrame:
    """Compute monthly retention and cumulative revenue for buyer cohorts defined by first order month."""
    activity = order_fact.groupBy(
        "customer_id", month_start("order_date").alias("month")
    ).agg(F.sum("order_total_ngn").alias("revenue"))
    # Each window partition below (customer, then cohort) has at most one row per month.
    activity = activity.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    cohort_metrics = activity.groupBy(
        "cohort_month", month_diff("month", "cohort_month").alias("months_since")
    ).agg(count("*").alias("active_buyers"), F.sum("revenue").alias("revenue_ngn"))
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return cohort_metrics.withColumn(
        "cohort_size", first("active_buyers").over(cohort_window)
    ).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_buyers",
        percentage("active_buyers", "cohort_size").alias("retention_pct"),
        "revenue_ngn",
        F.sum("revenue_ngn").over(cohort_window).alias("cumulative_revenue_ngn"),
    )


def order_sequence(order_fact: DataFrame) -> DataFrame:
    """Return each order's per-customer sequence number, days since the previous order and cumulative spend."""
    orders = order_fact.select(
        "order_id", "customer_id", "order_date", "order_total_ngn"
    )
    sequenced = with_running_aggregates(
        orders,
        group_by=["customer_id"],
        order_by=["order_date", "order_id"],
        sum_before={"earlier_orders": lit(1), "earlier_value": "order_total_ngn"},
        max_before={"previous_day": to_day("order_date")},
    )
    return sequenced.select(
        *orders.columns,
        (col("earlier_orders") + 1).alias("order_number"),
        datediff(to_day("order_date"), "previous_day").alias("days_since_previous"),
        (col("earlier_value") + col("order_total_ngn")).alias("value_to_date_ngn"),
    )


def segment_migration(orders: DataFrame, end_date: date) -> DataFrame:
    """Count buyers per segment transition, including no change, at each month end through the month of ``end_date``.

    To avoid a row per buyer per month, each active month starts an interval that lasts until the buyer's
    next active month. Identical intervals are aggregated, and only their counts are exploded by month.
    """
    cutoff = last_day(lit(end_date))
    order_day = to_day("order_date")
    activity = (
        orders.where(order_day <= cutoff)
        .groupBy("customer_id", last_day(order_day).alias("starts"))
        .agg(count("*").alias("orders"), F.max(order_day).alias("last_order"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("starts")
    frequency_cap = max(min_orders for _, _, min_orders in SEGMENT_RULES)
    activity = activity.withColumn(
        "frequency", least(F.sum("orders").over(customer_window), lit(frequency_cap))
    )

    previous_segment = _segment_at(
        _month_end("starts", -1),
        lag("last_order").over(customer_window),
        lag("frequency").over(customer_window),
    )
    intervals = activity.select(
        "starts",
        coalesce(lead("starts").over(customer_window), date_add(cutoff, 1)).alias(
            "next_starts"
        ),
        "last_order",
        "frequency",
        previous_segment.alias("entered_from"),
    )
    interval_counts = intervals.groupBy(*intervals.columns).count()
    monthly_counts = interval_counts.withColumn(
        "age", explode(sequence(lit(0), month_diff("next_starts", "starts") - 1))
    )

    month_offset = col("age")
    segment_inputs = (col("last_order"), col("frequency"))
    from_segment = when(month_offset == 0, col("entered_from")).otherwise(
        _segment_at(_month_end("starts", month_offset - 1), *segment_inputs)
    )
    return monthly_counts.groupBy(
        _month_end("starts", month_offset).alias("month_end"),
        from_segment.alias("from_segment"),
        _segment_at(_month_end("starts", month_offset), *segment_inputs).alias(
            "to_segment"
        ),
    ).agg(F.sum("count").alias("customers"))


def _month_end(column: str, month_offset: Column | int) -> Column:
    return last_day(add_months(column, month_offset))


def _segment_at(as_of: Column, last_order: Column, frequency: Column) -> Column:
    return when(last_order.isNull(), NON_BUYER_SEGMENT).otherwise(
        assign_segment(datediff(as_of, last_order), frequency)
    )


def quintile_scores(rfm: DataFrame) -> DataFrame:
    """Assign RFM scores from 1 to 5 by the exact fraction of buyers ranked strictly lower, so ties score the same.

    Only the lower bound of each quintile is collected (at most 15 values), and buyers are scored against those.
    """
    buyers = materialize(
        rfm.select("customer_id", "recency_days", "frequency", "monetary_value_ngn")
    )
    metrics = buyers.selectExpr(
        *(
            f"{metric_expr} AS {score}"
            for score, metric_expr in _SCORE_EXPRESSIONS.items()
        )
    )
    ranks = value_ranks(metrics.unpivot([], None, "score", "merit"), ["score"], "merit")
    quintiles = ranks.groupBy(
        "score", expr(f"1 + {_SCORE_LEVELS} * below div total").alias("level")
    )
    thresholds = sorted(quintiles.agg(F.min("merit").alias("floor")).collect())

    scores = dict.fromkeys(_SCORE_EXPRESSIONS, lit(1))
    for score, quintile, threshold in thresholds:
        scores[score] = when(
            expr(_SCORE_EXPRESSIONS[score]) >= threshold, quintile
        ).otherwise(scores[score])
    return buyers.withColumns(scores)


def account_links(customers: DataFrame) -> DataFrame:
    """Build edges between accounts that match on email, or on name, city and state, ignoring case and spacing.

    Each account is linked only to the smallest id among its matches, so n matches give n - 1 edges plus a self-loop.
    """
    # Normalised text has no newlines, so a composite key cannot collide with a different one or with an email.
    separator = lit("\n")
    composite_key = concat(
        normalise_text("full_name"),
        separator,
        normalise_text("city"),
        separator,
        normalise_text("state"),
    )
    match_keys = customers.select(
        "customer_id",
        explode(array(normalise_text("email"), composite_key)).alias("trait"),
    )
    match_keys = materialize(match_keys.dropna(subset="trait"))
    key_counts = match_keys.groupBy("trait").agg(
        F.min("customer_id").alias("match_id"), count("*").alias("holders")
    )
    return join_skewed_summary(
        match_keys, key_counts.where("holders > 1"), "trait"
    ).select("customer_id", "match_id")


def identity_groups(customers: DataFrame, order_fact: DataFrame) -> DataFrame:
    """Resolve each account to a person via connected components, and add that person's order count and spend."""
    components = connected_components(
        account_links(customers), "customer_id", "match_id"
    ).toDF("customer_id", "person_id")
    accounts = customers.join(components, "customer_id", "left").select(
        "customer_id", coalesce("person_id", "customer_id").alias("person_id")
    )
    person_totals = (
        accounts.join(aggregate_customer_orders(order_fact), "customer_id", "left")
        .groupBy("person_id")
        .agg(
            count("*").alias("accounts"),
            zeroifnull(F.sum("frequency")).alias("person_orders"),
            money_or_zero(F.sum("monetary_value_ngn")).alias("person_value_ngn"),
        )
    )
    return join_skewed_summary(accounts, person_totals, "person_id").select(
        "customer_id", *person_totals.columns
    )
