"""Entry points that train and apply each ML model on the raw tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.learning import buyers
from tillbook.learning.attribution import attribute_revenue
from tillbook.learning.conversions import expected_conversions
from tillbook.learning.recommendations import recommend
from tillbook.learning.revenue import forecast_revenue
from tillbook.models.queries import (
    REPORTING_DATE,
    fct_orders,
    mart_rfm_customer_segmentation,
    stg_order_items,
    stg_orders,
    stg_products,
)
from tillbook.schemas import MARKETING_SPEND
from tillbook.sources.tables import read_table

# Start of the reporting year's last quarter, which is held out for evaluation.
TRAINING_CUTOFF = date(2026, 10, 1)


def rfm_customer_clusters(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Group customers into four RFM clusters, as an alternative to the rule-based segments."""
    return buyers.cluster_by_rfm(mart_rfm_customer_segmentation(spark, data_dir, as_of))


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each customer's probability of ordering again within 90 days, to identify churn risk."""
    return buyers.predict_repeat_purchase(stg_orders(spark, data_dir), cutoff)


def customer_value_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast each customer's spend over the next 90 days, to complement historical lifetime value."""
    return buyers.forecast_customer_value(fct_orders(spark, data_dir), cutoff)


def daily_revenue_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast daily revenue for the next four weeks from trend and weekly seasonality."""
    return forecast_revenue(fct_orders(spark, data_dir), cutoff)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend ten products per customer, excluding those already purchased."""
    return recommend(
        stg_order_items(spark, data_dir),
        stg_orders(spark, data_dir),
        stg_products(spark, data_dir),
        cutoff,
    )


def campaign_conversion_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict daily conversions per campaign, to evaluate performance and impute missing counts."""
    return expected_conversions(read_table(spark, data_dir, MARKETING_SPEND), cutoff)


def channel_revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute revenue to each channel's spend, accounting for carry-over and diminishing returns."""
    return attribute_revenue(
        read_table(spark, data_dir, MARKETING_SPEND), fct_orders(spark, data_dir)
    )
