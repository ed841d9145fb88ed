"""Customer models: repeat purchase prediction, value forecasting and RFM clustering.

Both forecasts train on historical snapshots: features are computed one and two horizons before the
cutoff, labels come from the following horizon, and the model scores the snapshot at the cutoff.
"""

from __future__ import annotations

import logging
import math
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, get, lit, log1p

from tillbook.learning.regression import fit_and_predict
from tillbook.models.marts import days_since
from tillbook.sources.folders import materialize

log = logging.getLogger(__name__)

_TRAINING_SNAPSHOTS = 2
# L2 penalty on the standardised coefficients, relative to the total log-likelihood of the training set.
_RIDGE_PENALTY = 0.5
# Half-life of the exponential time decay applied to order weights.
_HALF_LIFE_DAYS = 180
# Smoothing priors for each customer: a rate of half an order in 90 days, and ten orders of the global mean value.
_PRIOR_ORDERS = 0.5
_PRIOR_DAYS = 90
_PRIOR_BASKETS = 10
# At this many orders in the last horizon, an active customer's own count and the prediction have equal weight.
_ORDERS_FOR_INDIVIDUAL_RATE = 50

# All features are bounded or log-scaled, so even a customer with a third of all orders is not an outlier.
_BEHAVIOUR_FEATURES = {
    "log_recency": "ln(1 + recency_days / 30)",
    "log_tenure": "ln(1 + tenure_days / 30)",
    "novelty": "1 / orders_before",
    "missed_orders": "missed",
    "log_missed_orders": "ln(1 + missed)",
}


def _build_snapshots(orders: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Build each customer's features and next-horizon outcomes at 0, 1 and 2 ``horizons_back`` from the cutoff."""
    exploded = orders.withColumn(
        "horizons_back", explode(lit(list(range(_TRAINING_SNAPSHOTS + 1))))
    )
    with_age = exploded.withColumn(
        "age", days_since("order_date", cutoff) - col("horizons_back") * horizon_days
    )
    weighted = with_age.where(col("age") > -horizon_days).selectExpr(
        "*", f"if(age > 0, pow(0.5, age / {_HALF_LIFE_DAYS}), 0) AS weight"
    )
    aggs = [
        "count_if(age > 0) AS orders_before",
        "min(if(age > 0, age, NULL)) AS recency_days",
        "max(age) AS tenure_days",
        "sum(weight) AS recent_orders",
        "sum(weight * greatest(order_total_ngn, 0)) AS recent_value",
        f"sum(if(age BETWEEN 1 AND {horizon_days}, order_total_ngn, 0)) AS previous_value_ngn",
        f"count_if(age BETWEEN 1 AND {horizon_days}) AS previous_orders",
        "count_if(age <= 0) AS later_orders",
        "sum(if(age <= 0, order_total_ngn, 0)) AS actual_value_ngn",
    ]
    customers = (
        weighted.groupBy("customer_id", "horizons_back")
        .agg(*map(expr, aggs))
        .where("orders_before > 0")
    )

    weighted_days = f"{_HALF_LIFE_DAYS / math.log(2)}D * (1 - pow(0.5, tenure_days / {_HALF_LIFE_DAYS}))"
    daily_rate = (
        f"(recent_orders + {_PRIOR_ORDERS}) / ({weighted_days} + {_PRIOR_DAYS})"
    )
    # Churn signal: orders expected since the last purchase at the customer's own rate, capped at one per week.
    capped_rate = (
        f"least(orders_before / (tenure_days - recency_days + {_PRIOR_DAYS}), 1 / 7)"
    )
    snapshots = customers.selectExpr(
        "*",
        f"ln({horizon_days} * {daily_rate}) AS log_usual_orders",
        f"least(recency_days * {capped_rate}, 10) AS missed",
    )
    return snapshots.withColumns(
        {name: expr(feature) for name, feature in _BEHAVIOUR_FEATURES.items()}
    )


def _predict(
    snapshots: DataFrame, features: list[str], prior: str, **glm_params
) -> DataFrame:
    """Train on past snapshots and add ``prediction`` to the cutoff snapshot, regularising small samples more.

    Logs a warning and falls back to ``prior`` only if all labels are zero, or all are one in a binomial model.
    """
    train_df = snapshots.where("horizons_back > 0")
    scoring_df = snapshots.where("horizons_back = 0")
    n_samples, n_repeat = train_df.agg(
        count("*"), expr("count_if(later_orders > 0)")
    ).first()
    if n_repeat == 0 or (n_repeat == n_samples and glm_params["family"] == "binomial"):
        log.warning(
            "%d of %d past buyers returned, so no model can be fitted; using %s",
            n_repeat,
            n_samples,
            prior,
        )
        return scoring_df.withColumn("prediction", expr(prior))
    return fit_and_predict(
        train_df, scoring_df, features, ridge=_RIDGE_PENALTY / n_samples, **glm_params
    )


def predict_repeat_purchase(
    orders: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """Predict each existing customer's probability of ordering within ``horizon_days`` of the cutoff.

    Uses logistic regression on order timing only. ``ordered_again`` is the actual outcome, for evaluation.
    """
    features = [*_BEHAVIOUR_FEATURES, "log_usual_orders"]
    snapshots = _build_snapshots(
        orders.withColumn("order_total_ngn", lit(0)), cutoff, horizon_days
    ).selectExpr(
        "customer_id",
        "horizons_back",
        "orders_before",
        "recency_days",
        "later_orders",
        "double(later_orders > 0) AS label",
        *features,
    )
    scored = _predict(
        materialize(snapshots),
        features,
        prior="1 - exp(-exp(log_usual_orders))",
        family="binomial",
    )
    return scored.selectExpr(
        "customer_id",
        "orders_before",
        "recency_days",
        "later_orders > 0 AS ordered_again",
        "round(prediction, 6) AS probability",
    )


def forecast_customer_value(
    orders: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """Forecast each existing customer's spend within ``horizon_days`` of the cutoff, with previous and actual spend.

    A Poisson regression predicts the order count, using the customer's baseline rate as an offset; very
    frequent customers are weighted towards their latest count instead. Orders are valued at the latest
    global average order value (AOV), scaled by the customer's AOV relative to that of all customers.
    """
    snapshots = materialize(_build_snapshots(orders, cutoff, horizon_days))
    global_aov, latest_aov = (
        snapshots.where("horizons_back = 0")
        .selectExpr(
            "zeroifnull(try_divide(sum(recent_value), sum(recent_orders)))",
            "try_divide(double(greatest(sum(previous_value_ngn), 0)), sum(previous_orders))",
        )
        .first()
    )
    customer_aov = (col("recent_value") + _PRIOR_BASKETS * global_aov) / (
        col("recent_orders") + _PRIOR_BASKETS
    )
    price_index = latest_aov / global_aov if latest_aov and global_aov else 1.0

    scored = _predict(
        snapshots,
        list(_BEHAVIOUR_FEATURES),
        prior="exp(log_usual_orders)",
        family="poisson",
        labelCol="later_orders",
        offsetCol="log_usual_orders",
    )
    blend_weight = expr(
        f"exp(-missed) * previous_orders / (previous_orders + {_ORDERS_FOR_INDIVIDUAL_RATE})"
    )
    expected_orders = blend_weight * col("previous_orders") + (1 - blend_weight) * col(
        "prediction"
    )
    predicted = F.round(expected_orders * customer_aov * price_index, 2).alias(
        "predicted_value_ngn"
    )
    return scored.select(
        "customer_id", "previous_value_ngn", "actual_value_ngn", predicted
    )


def cluster_by_rfm(rfm: DataFrame, n_clusters: int = 4, seed: int = 1) -> DataFrame:
    """Cluster customers with k-means on standardised recency, log frequency and log monetary value.

    Negative values are clipped to 0. Cluster IDs are assigned in ascending order of monetary value.
    """
    customers = materialize(
        rfm.select("customer_id", "recency_days", "frequency", "monetary_value_ngn")
    )
    if customers.isEmpty():
        return customers.withColumn("cluster_id", lit(0))
    features = {
        "recency": expr("double(greatest(recency_days, 0))"),
        "log_frequency": log1p("frequency"),
        "log_value": expr("log1p(greatest(monetary_value_ngn, 0))"),
    }
    points = VectorAssembler(inputCols=list(features), outputCol="point").transform(
        customers.withColumns(features)
    )
    points = (
        StandardScaler(inputCol="point", outputCol="features", withMean=True)
        .fit(points)
        .transform(points)
    )
    # The default block solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=n_clusters, seed=seed, maxIter=100, tol=5e-3, solver="row").fit(
        points
    )

    centroid_values = [centroid[-1] for centroid in model.clusterCenters()]
    sorted_clusters = sorted(
        range(len(centroid_values)), key=centroid_values.__getitem__
    )
    labels = [sorted_clusters.index(cluster) for cluster in range(len(centroid_values))]
    return model.transform(points).select(
        *customers.columns, get(lit(labels), "prediction").alias("cluster_id")
    )
