"""Shared model helpers: generalized linear model (GLM) fitting and calendar features for daily revenue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Minimum regularisation that keeps the fit stable when a feature has near-zero variance.
_MIN_RIDGE_PENALTY = 1e-4
# Day of the month when salary payments begin.
_PAYDAY = 25


def fit_and_predict(
    train_df: DataFrame,
    scoring_df: DataFrame,
    features: Sequence[str],
    ridge: float = 0.0,
    **glm_params,
) -> DataFrame:
    """Fit a GLM on ``train_df`` and return ``scoring_df`` with a ``prediction`` column.

    The fit is convex and deterministic, so it does not depend on how rows are partitioned.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    assembled = assembler.transform(train_df).persist()
    try:
        model = GeneralizedLinearRegression(
            regParam=max(ridge, _MIN_RIDGE_PENALTY), **glm_params
        ).fit(assembled)
    finally:
        assembled.unpersist()
    return model.transform(assembler.transform(scoring_df)).drop("features")


def calendar_features(date_col: str) -> dict[str, Column]:
    """Return indicator columns for each day of the week except Monday, and for days on or after payday."""
    weekdays = {
        f"weekday_{weekday}": f"weekday({date_col}) = {weekday}"
        for weekday in range(1, 7)
    }
    conditions = weekdays | {"after_payday": f"day({date_col}) >= {_PAYDAY}"}
    return {
        name: expr(f"double({condition})") for name, condition in conditions.items()
    }
