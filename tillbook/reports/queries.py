"""Entry points that compute each report from the raw tables in a data directory."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillbook.models.queries import (
    REPORTING_DATE,
    fct_orders,
    mart_customer_360,
    mart_daily_revenue,
    mart_product_performance,
    mart_rfm_customer_segmentation,
    stg_customers,
    stg_exchange_rate,
    stg_marketing_spend,
    stg_order_items,
    stg_orders,
    stg_payments,
    stg_products,
)
from tillbook.reports import (
    baskets,
    currency,
    customers,
    estimates,
    marketing,
    payments,
    products,
    revenue,
)
from tillbook.schemas import MARKETING_SPEND
from tillbook.sources.folders import create_scratch_folder
from tillbook.sources.store import TableStore
from tillbook.sources.tables import read_table


def _load_sales_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "lines": stg_order_items(spark, data_dir),
        "orders": stg_orders(spark, data_dir),
        "products": stg_products(spark, data_dir),
    }


def report_revenue_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with monthly revenue and growth, for the revenue dashboard."""
    return revenue.revenue_overview(mart_daily_revenue(spark, data_dir))


def report_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue with rolling sums, month-to-date totals and prior-year same-weekday revenue."""
    return revenue.revenue_trend(fct_orders(spark, data_dir))


def revenue_growth_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's monthly revenue change into price, volume and assortment effects."""
    return revenue.growth_bridge(**_load_sales_tables(spark, data_dir))


def report_revenue_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count, buyer count and lifetime value by city and state, with subtotals."""
    return revenue.revenue_by_location(
        stg_customers(spark, data_dir), fct_orders(spark, data_dir)
    )


def report_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales cube over the dashboard dimensions: month, category, customer state and order status."""
    return revenue.sales_cube(
        **_load_sales_tables(spark, data_dir), customers=stg_customers(spark, data_dir)
    )


def report_customer_insights(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Summarize customers, orders and lifetime value per segment, including non-buyers, for the customer dashboard."""
    return customers.segment_summary(mart_customer_360(spark, data_dir), as_of)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and cumulative revenue for cohorts defined by first order month."""
    return customers.cohort_retention(fct_orders(spark, data_dir))


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each buyer's orders and add days since the previous order and running lifetime value."""
    return customers.order_sequence(fct_orders(spark, data_dir))


def rfm_segment_migration(
    spark: SparkSession, data_dir: str, through: date = REPORTING_DATE
) -> DataFrame:
    """Recompute RFM segments at each month end and count the transitions between them."""
    return customers.segment_migration(stg_orders(spark, data_dir), through)


def rfm_quintile_scores(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value, relative to all buyers."""
    return customers.quintile_scores(
        mart_rfm_customer_segmentation(spark, data_dir, as_of)
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run identity resolution on customer accounts so that lifetime value can be reported per person."""
    return customers.identity_groups(
        stg_customers(spark, data_dir), fct_orders(spark, data_dir)
    )


def report_top_sellers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by sales value, for the product dashboard."""
    return products.top_sellers(mart_product_performance(spark, data_dir), n)


def report_category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product count, units, sales and sales share per category, for the product dashboard."""
    return products.category_breakdown(mart_product_performance(spark, data_dir))


def report_monthly_category_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by sales value per category and month."""
    return products.monthly_category_leaders(**_load_sales_tables(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative sales share."""
    return products.abc_classes(mart_product_performance(spark, data_dir))


def product_stock_cover(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute days of stock cover per product from its recent sales rate."""
    return products.stock_cover(**_load_sales_tables(spark, data_dir), as_of=as_of)


def product_pair_affinity(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Return co-purchased product pairs with confidence and lift."""
    return baskets.pair_affinity(stg_order_items(spark, data_dir), min_orders)


def product_affinity_groups(
    spark: SparkSession,
    data_dir: str,
    min_orders: int = 3,
    min_overlap: Decimal = Decimal("0.05"),
) -> DataFrame:
    """Group catalog products into connected components linked by frequent co-purchases."""
    return baskets.affinity_groups(
        stg_order_items(spark, data_dir),
        stg_products(spark, data_dir),
        min_orders,
        min_overlap,
    )


def frequent_product_bundles(
    spark: SparkSession, data_dir: str, min_orders: int = 10, max_size: int = 5
) -> DataFrame:
    """Find frequent itemsets of products ordered together, as bundle candidates."""
    return baskets.bundles(stg_order_items(spark, data_dir), min_orders, max_size)


def report_channel_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend, unit costs and conversion rate per channel, for the marketing dashboard."""
    return marketing.channel_efficiency(stg_marketing_spend(spark, data_dir))


def marketing_return_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly marketing spend with revenue and first-time buyers."""
    return marketing.return_by_month(
        stg_marketing_spend(spark, data_dir), fct_orders(spark, data_dir)
    )


def campaign_spend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily spend far above a campaign's trailing median, since ingestion does no range validation."""
    return marketing.spend_spikes(read_table(spark, data_dir, MARKETING_SPEND))


def report_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare payment methods by month on attempts, success rate, amount collected and time to pay."""
    return payments.method_comparison(
        stg_payments(spark, data_dir), stg_orders(spark, data_dir)
    )


def dedupe_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reruns and corrections in the append-only rate history by currency pair and timestamp."""
    return currency.latest_observations(stg_exchange_rate(spark, data_dir))


def daily_rate_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one closing rate per currency pair and day, forward-filling missing days."""
    return currency.rate_calendar(stg_exchange_rate(spark, data_dir))


def orders_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each order total to USD using the exchange rate as of the order timestamp."""
    return currency.convert_orders(
        fct_orders(spark, data_dir), stg_exchange_rate(spark, data_dir)
    )


def approx_unique_buyers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per day, month, year and overall, writing the daily sketches under ``target``."""
    store = TableStore(spark, target or create_scratch_folder(spark, "sketches"))
    with store.transaction() as txn:
        sketches = txn.replace(
            "daily_buyer_sketches",
            estimates.daily_buyer_sketches(stg_orders(spark, data_dir)),
        )
    return estimates.buyers_per_period(sketches)


def approx_rolling_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trailing 30-day and 90-day distinct buyers for every day."""
    return estimates.rolling_buyers(
        estimates.daily_buyer_sketches(stg_orders(spark, data_dir))
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly median and upper percentiles of order value, which the marts' averages do not capture."""
    return estimates.order_value_quantiles(fct_orders(spark, data_dir))


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and buyers per category and month, which cannot be summed from the product mart."""
    return estimates.category_reach(**_load_sales_tables(spark, data_dir))
