"""Revenue reports by time, location and dashboard dimension.

Unpartitioned windows in this module run on aggregated data, so they hold at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    lag,
    last,
    lit,
    unix_date,
    when,
    zeroifnull,
)

from tillbook.functions.dates import to_day, month_start
from tillbook.functions.money import (
    MONEY_TYPE,
    line_total,
    money_or_zero,
    percent_change,
    rounded_ratio,
)
from tillbook.operators.calendar import fill_missing_dates

_YOY_LAG_DAYS = 364


def revenue_overview(daily_revenue: DataFrame) -> DataFrame:
    """Return each daily mart row with its month's revenue and growth over the previous month with orders."""
    daily = daily_revenue.select(
        "order_date", "total_orders", "unique_customers", "order_value_ngn"
    )
    daily = daily.withColumn("month", month_start("order_date"))
    daily = daily.withColumn(
        "month_revenue_ngn", F.sum("order_value_ngn").over(Window.partitionBy("month"))
    )
    prior_months_window = Window.orderBy(unix_date("month")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    daily = daily.withColumn(
        "previous", last("month_revenue_ngn").over(prior_months_window)
    )
    return daily.withColumn(
        "revenue_growth_pct", percent_change("month_revenue_ngn", "previous")
    ).drop("previous")


def growth_bridge(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Decompose each category's monthly revenue change into price, volume and assortment effects.

    Each month is compared with the previous month that has orders. For a product sold in both months, restated revenue
    is current units at the previous average price. The volume effect is restated minus previous revenue, and the price
    effect is current minus restated revenue. For any other product, the entire change is the assortment effect.
    Unknown products are grouped under a null category.
    """
    order_months = orders.select("order_id", month_start("order_date").alias("month"))
    month_window = Window.orderBy("month")
    month_pairs = (
        order_months.select("month")
        .distinct()
        .withColumn("previous_month", lag("month").over(month_window))
        .dropna()
    )
    month_lookup = month_pairs.selectExpr(
        "*", "explode(array(month, previous_month)) AS sold_in"
    )
    grouped_lines = lines.join(order_months, "order_id").groupBy(
        "product_id", col("month").alias("sold_in")
    )
    sales = grouped_lines.agg(
        F.sum("quantity").alias("units"), F.sum(line_total()).alias("value")
    )

    period_aggs = [
        F.expr(f"sum(if(sold_in = {prefix}month, {measure}, 0)) AS {prefix}{measure}")
        for prefix in ("", "previous_")
        for measure in ("units", "value")
    ]
    enriched_sales = sales.join(
        products.select("product_id", "category"), "product_id", "left"
    ).join(month_lookup, "sold_in")
    period_totals = enriched_sales.groupBy(
        "product_id", "category", *month_pairs.columns
    ).agg(*period_aggs)
    restated_revenue = rounded_ratio(F.expr("units * previous_value"), "previous_units")
    restated = period_totals.withColumn(
        "restated", when(F.expr("units > 0 AND previous_units > 0"), restated_revenue)
    )
    metric_exprs = {
        "revenue_ngn": "value",
        "previous_revenue_ngn": "previous_value",
        "price_effect_ngn": "value - restated",
        "volume_effect_ngn": "restated - previous_value",
        "assortment_effect_ngn": "if(restated IS NULL, value - previous_value, 0)",
    }
    return restated.groupBy("month", "category", "previous_month").agg(
        *(
            money_or_zero(F.expr(f"sum({expr})")).alias(name)
            for name, expr in metric_exprs.items()
        )
    )


def daily_series(order_fact: DataFrame) -> DataFrame:
    """Return daily order counts and revenue from the first order to the last, zero-filling days without orders."""
    daily = order_fact.groupBy(to_day("order_date").alias("order_date")).agg(
        count("*").alias("total_orders"),
        F.sum("order_total_ngn").alias("order_value_ngn"),
    )
    return fill_missing_dates(daily, "order_date").fillna(0)


def revenue_trend(order_fact: DataFrame) -> DataFrame:
    """Return the gap-filled daily series with 7-day, 28-day, month-to-date and prior-year same-weekday revenue."""
    day_window = Window.orderBy("order_date")
    revenue = F.sum("order_value_ngn")
    return daily_series(order_fact).withColumns(
        {
            "revenue_7d_ngn": revenue.over(day_window.rowsBetween(-6, 0)),
            "revenue_28d_ngn": revenue.over(day_window.rowsBetween(-27, 0)),
            "month_to_date_ngn": revenue.over(
                day_window.partitionBy(month_start("order_date"))
            ),
            "year_ago_ngn": lag("order_value_ngn", _YOY_LAG_DAYS).over(day_window),
        }
    )


def revenue_by_location(customers: DataFrame, order_fact: DataFrame) -> DataFrame:
    """Aggregate customers, buyers, orders and value per city, per state and overall; ``grain`` identifies the level."""
    buyer_totals = order_fact.groupBy("customer_id").agg(
        count("*").alias("orders"),
        F.sum("order_total_ngn").alias("value"),
        F.expr("sum(if(status = 'cancelled', order_total_ngn, NULL))").alias(
            "cancelled"
        ),
    )
    # Roll up subtotals from the city aggregates to avoid expanding every customer row across all three grains.
    city_totals = (
        customers.join(buyer_totals, "customer_id", "left")
        .groupBy("state", "city")
        .agg(
            count("*").alias("customers"),
            count("orders").alias("buyers"),
            F.sum("orders").alias("total_orders"),
            F.sum("value").alias("lifetime_value_ngn"),
            F.sum("cancelled").alias("cancelled_value_ngn"),
        )
    )
    sum_exprs = [
        zeroifnull(F.sum(column)).alias(column) for column in city_totals.columns[2:]
    ]
    grain = when(grouping("city") == 0, "city").otherwise("state").alias("grain")
    location_totals = city_totals.groupingSets(
        [["state", "city"], ["state"]], "state", "city"
    ).agg(grain, *sum_exprs)
    # Unlike a rollup, a global aggregate returns a row even when the input is empty.
    grand_total = city_totals.agg(lit("all").alias("grain"), *sum_exprs)
    return location_totals.unionByName(grand_total, allowMissingColumns=True).select(
        "grain", *city_totals.columns
    )


def sales_cube(
    lines: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return units, exact distinct orders and sales for all 16 grouping sets of month, category, state and status.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: month = 8, category = 4, state = 2, status = 1.
    An order has one month, state and status, so order counts are additive across those dimensions. Orders
    only need counting twice, with and without category; the other subtotals come from the small base aggregate.
    """
    lines_with_category = lines.join(
        products.select("product_id", "category"), "product_id", "left"
    )
    order_totals = lines_with_category.groupingSets(
        [["order_id", "category"], ["order_id"]], "order_id", "category"
    ).agg(
        grouping("category").alias("any_category"),
        F.sum("quantity").alias("units"),
        F.sum(line_total()).alias("sales"),
    )
    order_dims = orders.join(
        customers.select("customer_id", "state"), "customer_id", "left"
    )
    order_dims = order_dims.select(
        "order_id", month_start("order_date").alias("month"), "state", "status"
    )
    base_aggregate = (
        order_totals.join(order_dims, "order_id")
        .groupBy("any_category", "category", "month", "state", "status")
        .agg(
            F.sum("units").alias("units"),
            count("*").alias("orders"),
            F.sum("sales").alias("sales"),
        )
    )
    return base_aggregate.sparkSession.sql(
        f"""
        SELECT 8 * grouping(month) + 4 * any_category + 2 * grouping(state) + grouping(status) AS rolled_up,
               month, category, state, status,
               sum(units) AS unit_sold, sum(orders) AS number_of_orders, CAST(sum(sales) AS {MONEY_TYPE}) AS sales_value_ngn
        FROM {{cells}}
        GROUP BY any_category, category, CUBE (month, state, status)
        """,
        cells=base_aggregate,
    )
