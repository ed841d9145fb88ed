"""Build the revenue, customer, product and marketing dashboard datasets from the published models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.money import MONEY_TYPE
from tillbook.operators.relational import union_all
from tillbook.plans.refresh import refresh_all
from tillbook.plans.warehouse import open_warehouse
from tillbook.reports import customers, marketing, products, revenue
from tillbook.session import concurrently
from tillbook.sources.catalog import DEFAULT_DATABASE
from tillbook.sources.store import TableStore

# Each report's dimension column, followed by its headline count, amount and ratio.
_HEADLINE_COLUMNS = {
    "report_revenue_overview": (
        "order_date",
        "total_orders",
        "order_value_ngn",
        "revenue_growth_pct",
    ),
    "report_customer_insights": (
        "customer_segment",
        "customers",
        "lifetime_value_ngn",
        "NULL",
    ),
    "report_top_sellers": ("product_id", "unit_sold", "sales_value_ngn", "NULL"),
    "report_category_breakdown": (
        "category",
        "unit_sold",
        "sales_value_ngn",
        "sales_share_pct",
    ),
    "report_channel_roi": (
        "channel",
        "total_conversions",
        "total_spend_ngn",
        "cost_per_conversion",
    ),
}
_HEADLINE_TYPES = {
    "item": "string",
    "item_count": "bigint",
    "value_ngn": MONEY_TYPE,
    "ratio": MONEY_TYPE,
}


def refresh_dashboards(
    spark: SparkSession,
    source: str,
    target: str,
    as_of: date | None = None,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Run the daily refresh from ``source`` into ``target``, then publish the dashboards to ``<target>/dashboards``.

    The reports run in a separate Spark session, so they see only what an external reporting tool would.
    """
    refresh_all(spark, source, target, as_of, database)
    return publish_dashboards(
        spark.newSession(), f"{target}/models", f"{target}/dashboards", as_of, database
    )


def publish_dashboards(
    spark: SparkSession,
    warehouse: str,
    target: str,
    as_of: date | None = None,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Build the five dashboard reports from the models in ``warehouse`` and atomically replace those in ``target``.

    Returns one summary row per report row: the ``report``, the ``item``, and its headline count, amount and ratio.
    """
    open_warehouse(spark, warehouse, database)

    def read_model(name: str) -> DataFrame:
        return spark.table(f"{database}.{name}")

    reports = {
        "report_revenue_overview": revenue.revenue_overview(
            read_model("mart_daily_revenue")
        ),
        "report_customer_insights": customers.segment_summary(
            read_model("mart_customer_360"), as_of
        ),
        "report_top_sellers": products.top_sellers(
            read_model("mart_product_performance"), 10
        ),
        "report_category_breakdown": products.category_breakdown(
            read_model("mart_product_performance")
        ),
        "report_channel_roi": marketing.channel_efficiency(
            read_model("stg_marketing_spend")
        ),
    }
    store = TableStore(spark, target)
    with store.transaction() as txn:
        concurrently(spark, lambda name: txn.replace(name, reports[name]), reports)
    return union_all(
        _select_headline_metrics(name, store.read(name)) for name in reports
    )


def _select_headline_metrics(name: str, report: DataFrame) -> DataFrame:
    column_specs = zip(_HEADLINE_COLUMNS[name], _HEADLINE_TYPES.items())
    return report.selectExpr(
        f"'{name}' AS report",
        *(
            f"CAST({expr} AS {dtype}) AS {alias}"
            for expr, (alias, dtype) in column_specs
        ),
    )
