"""Product reports: best sellers, category breakdown, ABC classification and stock cover."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    row_number,
    when,
    zeroifnull,
)

from tillbook.functions.dates import to_day, month_start
from tillbook.functions.money import MONEY_TYPE, line_total, percentage, rounded_ratio
from tillbook.operators.running import with_running_aggregates

# A product qualifies for a class if the cumulative sales share of higher-ranked products is below its threshold.
_CLASS_A_PCT, _CLASS_B_PCT = 80, 95
_SALES_RATE_DAYS = 30


def _sales_rank_order() -> list:
    return [desc("sales_value_ngn"), "product_id"]


def top_sellers(performance: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by sales value, breaking ties by lowest product ID."""
    top_products = performance.orderBy(*_sales_rank_order()).limit(n)
    rank = row_number().over(Window.orderBy(*_sales_rank_order())).alias("sales_rank")
    return top_products.select(
        rank,
        "product_id",
        "product_name",
        "category",
        "unit_sold",
        "number_of_orders",
        "sales_value_ngn",
    )


def category_breakdown(performance: DataFrame) -> DataFrame:
    """Return product count, units, sales and sales share per category. Order counts are omitted as non-additive."""
    categories = performance.groupBy("category").agg(
        count("*").alias("products"),
        F.sum("unit_sold").alias("unit_sold"),
        F.sum("sales_value_ngn").alias("sales_value_ngn"),
    )
    # The unpartitioned window holds only one row per category.
    with_total = categories.withColumn(
        "all_sales", F.sum("sales_value_ngn").over(Window.partitionBy())
    )
    return with_total.select(
        *categories.columns,
        percentage("sales_value_ngn", "all_sales").alias("sales_share_pct"),
    )


def monthly_category_leaders(
    lines: DataFrame, orders: DataFrame, products: DataFrame, n: int = 3
) -> DataFrame:
    """Return the top ``n`` products by sales value per category and month."""
    lines_with_month = lines.join(
        orders.select("order_id", month_start("order_date").alias("month")), "order_id"
    )
    sales = lines_with_month.groupBy("month", "product_id").agg(
        F.sum("quantity").alias("unit_sold"),
        F.sum(line_total()).cast(MONEY_TYPE).alias("sales_value_ngn"),
    )
    # Spark applies the rank limit within each task before the shuffle, so a large category does not cause skew.
    rank = row_number().over(
        Window.partitionBy("month", "category").orderBy(*_sales_rank_order())
    )
    ranked = (
        sales.join(products, "product_id")
        .withColumn("sales_rank", rank)
        .where(col("sales_rank") <= n)
    )
    return ranked.select(
        "month",
        "category",
        "sales_rank",
        "product_id",
        "product_name",
        "unit_sold",
        "sales_value_ngn",
    )


def abc_classes(performance: DataFrame) -> DataFrame:
    """Return each product's rank, cumulative sales share and ABC class: A up to 80%, B up to 95%, otherwise C."""
    ranked = with_running_aggregates(
        performance.select("product_id", "sales_value_ngn"),
        order_by=_sales_rank_order(),
        sum_before={"better_products": lit(1), "better_sales": "sales_value_ngn"},
        group_sum={"all_sales": "sales_value_ngn"},
    )
    preceding_sales = col("better_sales")
    total = expr("if(all_sales > 0, all_sales, NULL)")
    abc_class = when(preceding_sales * 100 < total * _CLASS_A_PCT, "A").when(
        preceding_sales * 100 < total * _CLASS_B_PCT, "B"
    )
    return ranked.select(
        "product_id",
        "sales_value_ngn",
        (col("better_products") + 1).alias("sales_rank"),
        percentage(preceding_sales + col("sales_value_ngn"), total).alias(
            "cumulative_share_pct"
        ),
        abc_class.otherwise("C").alias("abc_class"),
    )


def stock_cover(
    products: DataFrame, lines: DataFrame, orders: DataFrame, as_of: date
) -> DataFrame:
    """Compute days of stock cover per product from its sales rate over the 30 days ending on ``as_of``."""
    order_dates = orders.select("order_id", to_day("order_date").alias("day")).where(
        col("day") <= as_of
    )
    is_recent = col("day") > as_of - timedelta(days=_SALES_RATE_DAYS)
    sales = (
        lines.join(order_dates, "order_id")
        .groupBy("product_id")
        .agg(
            F.sum(when(is_recent, col("quantity"))).alias("units"),
            F.max("day").alias("last_sold_date"),
        )
    )
    days_of_cover = rounded_ratio(
        col("stock_qty").cast("bigint") * _SALES_RATE_DAYS, "units"
    )
    return products.join(sales, "product_id", "left").select(
        "product_id",
        "stock_qty",
        zeroifnull("units").alias("units_30d"),
        "last_sold_date",
        when(col("units") > 0, days_of_cover).alias("days_of_cover"),
    )
