"""Daily revenue forecasting."""

from __future__ import annotations

import sys
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    expr,
    greatest,
    lit,
    nullif,
    percentile,
    tanh,
    when,
)

from tillbook.learning.regression import calendar_features, fit_and_predict
from tillbook.models.marts import days_since
from tillbook.sources.folders import materialize

# Half-life of the time decay on sample weights, so that the forecast level tracks recent data.
_HALF_LIFE_DAYS = 120
# The trend saturates over this many days in either direction, which limits the leverage of a mistyped year.
_TREND_DAYS = 1500
# Weight, in days of observations, of the prior that future days have average revenue.
_PRIOR_DAYS = 1.0
_REWEIGHTING_ITERATIONS = 2
# At this age a day's weight is negligible in double precision, so older days without orders are not gap-filled.
_NEGLIGIBLE_WEIGHT_AGE_DAYS = sys.float_info.mant_dig * _HALF_LIFE_DAYS


def forecast_revenue(
    orders: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast daily revenue for ``horizon_days`` starting at the cutoff, alongside the actuals.

    Trend, weekday and payday effects are multiplicative and fitted on every day since the first order, including
    days without orders. Huber weights cap a day's influence at that of twice its expected revenue, making the fit
    robust to very large orders. The forecast is zero if there is no revenue before the cutoff.
    """
    daily = orders.groupBy((-days_since("order_date", cutoff)).alias("offset")).agg(
        count("*").alias("actual_orders"),
        F.sum("order_total_ngn").alias("actual_revenue_ngn"),
    )
    daily = materialize(daily)
    active = daily.where("offset < 0 AND actual_revenue_ngn > 0")
    start, median_revenue, n_active = active.selectExpr(
        "min(offset)", "median(actual_revenue_ngn)", "count(*)"
    ).first()

    offsets = orders.sparkSession.range(
        max(start or 0, -_NEGLIGIBLE_WEIGHT_AGE_DAYS), horizon_days, 1, 1
    ).selectExpr("int(id) AS offset")
    series = offsets.join(
        daily.where(col("offset").between(start or 0, horizon_days - 1)),
        "offset",
        "full",
    ).fillna(0)
    series = series.withColumn("order_date", date_add(lit(cutoff), "offset"))
    forecast = lit(0.0)
    if n_active:
        scaled_revenue = when(
            col("offset") < 0, greatest("actual_revenue_ngn", lit(0)) / median_revenue
        )
        series = _fit(
            series.withColumn("label", scaled_revenue.otherwise(n_active / -start)),
            horizon_days,
        )
        forecast = F.round(col("prediction") * median_revenue, 2)
    future = series.where("offset >= 0")
    return future.select(
        "order_date",
        "actual_orders",
        "actual_revenue_ngn",
        forecast.alias("forecast_revenue_ngn"),
    )


def _fit(series: DataFrame, horizon_days: int) -> DataFrame:
    """Fit a robust Poisson regression and add a daily ``prediction``. Future days hold the prior as their ``label``."""
    features = calendar_features("order_date") | {
        "trend": tanh(col("offset") / _TREND_DAYS)
    }
    base_weight = expr(
        f"if(offset < 0, pow(2, offset / {_HALF_LIFE_DAYS}), {_PRIOR_DAYS / horizon_days}D)"
    )
    # Initialise with the rolling median of non-zero days within two weeks, which is robust to single-day outliers.
    rolling_window = Window.orderBy("offset").rowsBetween(-14, 14)
    median = coalesce(
        percentile(nullif("label", lit(0.0)), 0.5).over(rolling_window), lit(1.0)
    )
    series = materialize(
        series.withColumns({**features, "relevance": base_weight, "prediction": median})
    )
    for _ in range(_REWEIGHTING_ITERATIONS):
        huber_weight = expr(
            "if(label > 2 * prediction, prediction / (label - prediction), 1)"
        )
        weighted = series.withColumn("weight", col("relevance") * huber_weight).drop(
            "prediction"
        )
        series = fit_and_predict(
            weighted, weighted, list(features), family="poisson", weightCol="weight"
        )
    return series
