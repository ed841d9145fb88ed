"""A media-mix model that attributes daily revenue to each marketing channel's spend.

Revenue is modelled as a baseline (trend, seasonality, weekday, payday) plus one effect per channel. Spend
is transformed with geometric adstock and a saturation curve (Jin et al., "Bayesian
Methods for Media Mix Modeling with Carryover and Shape Effects", 2017). Spark aggregates the tables into
normal equations for each candidate decay rate and saturation; only those small matrices are solved on the driver.

The model is observational: a channel whose budget follows demand is credited with part of that demand.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    datediff,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    zeroifnull,
)

from tillbook.functions.money import MONEY_TYPE, money_or_zero
from tillbook.functions.text import normalise_text
from tillbook.learning.regression import calendar_features
from tillbook.reports.revenue import daily_series
from tillbook.session import concurrently
from tillbook.sources.folders import materialize

# Candidate decay rates (the fraction of an effect retained after one day) and half-saturation points
# (as multiples of the channel's mean adstock on days with spend).
ADSTOCK_DECAY_RATES = (0.0, 0.3, 0.6, 0.8)
SATURATIONS = (0.5, 1.0, 2.0, 4.0)
# Each ridge penalty is equivalent to adding that many days with full channel response and no revenue effect.
RIDGE_PENALTIES = (0.01, 1.0, 10.0)
UNNAMED_CHANNEL = "(unnamed)"

_FOLDS, _DAYS_PER_BLOCK = 5, 14
# Revenue is attributed only if the mean reduction in holdout error across folds exceeds this many standard errors.
_STANDARD_ERRORS = 3
_SWEEPS, _TOLERANCE = 500, 1e-9
_SHAPE_COLUMNS = ["carry_over", "saturation"]

NormalEquations = dict[tuple[float, float], list[np.ndarray]]


@dataclass(frozen=True)
class _AttributionFit:
    """Each channel's maximum daily effect and the shared (decay, saturation) shape, unset if marketing shows no effect."""

    effects: list[float]
    shape: tuple[float | None, float | None] = (None, None)
    error: float | None = None
    baseline_error: float | None = None


def attribute_revenue(spend: DataFrame, fact: DataFrame) -> DataFrame:
    """Return each channel's total spend, attributed revenue, and average and marginal return on spend.

    The model is fitted on the date range both tables cover, and returns are per naira of ``modelled_spend_ngn``, the
    spend in that range. Effects are shrunk towards 0, most strongly for channels with few active days. The two error
    columns are the RMSE on two-week holdout blocks for the selected model and a baseline without marketing. Unless
    marketing significantly lowers that error, the baseline is selected: nothing is attributed and ``carry_over`` is null.
    """
    channel = coalesce(normalise_text("channel"), lit(UNNAMED_CHANNEL)).alias("channel")
    daily_spend = spend.groupBy(channel, col("spend_date").alias("day")).agg(
        F.sum("amount_ngn").alias("amount")
    )
    daily_revenue = daily_series(fact).toDF("day", "orders", "revenue")
    daily_spend, daily_revenue = concurrently(
        spend.sparkSession, materialize, [daily_spend, daily_revenue]
    )
    first_day, last_day, channels = daily_spend.selectExpr(
        "min(day)", "max(day)", "sort_array(collect_set(channel))"
    ).first()
    modelled_days = daily_revenue.where(col("day").between(first_day, last_day))
    responses = materialize(_compute_channel_responses(daily_spend, modelled_days))
    fit = _select_best_fit(
        _build_normal_equations(responses, modelled_days, channels) if channels else {},
        len(channels),
    )

    best_fit_responses = responses.where(
        (col("carry_over") == fit.shape[0]) & (col("saturation") == fit.shape[1])
    )
    response_totals = best_fit_responses.groupBy("channel", "carry_over").agg(
        F.sum("response").alias("response"),
        # Derivative of the response with respect to a uniform scaling of the channel's spend.
        expr("sum(response * (1 - response)) AS slope"),
        F.max("half_effect").alias("half_effect_spend_ngn"),
    )
    spend_totals = daily_spend.join(modelled_days, "day", "left").groupBy("channel")
    spend_totals = spend_totals.agg(
        F.sum("amount").cast(MONEY_TYPE).alias("spend_ngn"),
        money_or_zero(expr("sum(amount) FILTER (WHERE orders IS NOT NULL)")).alias(
            "modelled_spend_ngn"
        ),
    )
    effect = map_from_arrays(lit(channels), lit(fit.effects)).cast(
        "map<string, double>"
    )[col("channel")]
    return spend_totals.join(response_totals, "channel", "left").select(
        *spend_totals.columns,
        (effect * zeroifnull("response")).alias("attributed_revenue_ngn"),
        try_divide(effect * zeroifnull("response"), "modelled_spend_ngn").alias(
            "return_per_naira"
        ),
        try_divide(effect * zeroifnull("slope"), "modelled_spend_ngn").alias(
            "marginal_return_per_naira"
        ),
        "carry_over",
        "half_effect_spend_ngn",
        lit(fit.error).cast("double").alias("holdout_error_ngn"),
        lit(fit.baseline_error).cast("double").alias("baseline_holdout_error_ngn"),
    )


def _compute_channel_responses(
    daily_spend: DataFrame, modelled_days: DataFrame
) -> DataFrame:
    """Compute the saturated ``response`` (0 to 1) to adstocked spend per candidate shape, channel and modelled day."""
    calendar = modelled_days.agg(collect_list("day")).scalar()
    date_spine = (
        daily_spend.select("channel")
        .distinct()
        .select("channel", explode(calendar).alias("day"))
    )
    by_channel_day = daily_spend.unionByName(
        date_spine, allowMissingColumns=True
    ).groupBy("channel", "day")
    # Clamp net-refund days to 0 so they add no adstock. Each channel's array is bounded by the number of calendar days.
    by_channel = by_channel_day.agg(
        expr("double(greatest(sum(amount), 0)) AS amount")
    ).groupBy("channel")
    histories = by_channel.agg(
        sort_array(collect_list(struct("day", "amount"))).alias("history")
    )

    decay_grid = histories.withColumn(
        "carry_over", explode(lit(list(ADSTOCK_DECAY_RATES)))
    )
    adstocked = decay_grid.select(
        "channel",
        "carry_over",
        inline(_with_adstock(col("history"), col("carry_over"))),
    )
    mean_adstock = avg(expr("if(amount > 0, pressure, NULL)")).over(
        Window.partitionBy("carry_over", "channel")
    )
    modelled_adstock = adstocked.withColumn("usual", mean_adstock).join(
        modelled_days, "day", "left_semi"
    )
    shape_grid = modelled_adstock.withColumn(
        "saturation", explode(lit(list(SATURATIONS)))
    )
    return shape_grid.withColumn("half_effect", expr("saturation * usual")).withColumn(
        "response", expr("zeroifnull(pressure / (pressure + half_effect))")
    )


def _with_adstock(history: Column, decay_rate: Column) -> Column:
    """Add geometric adstock (``pressure``) to a date-sorted spend array. The decay weights are normalised to sum to 1."""

    def append_day(acc: Column, current: Column) -> Column:
        previous = try_element_at(acc, lit(-1))
        decayed_adstock = zeroifnull(
            previous["pressure"]
            * F.pow(decay_rate, datediff(current["day"], previous["day"]))
        )
        return array_append(
            acc,
            current.withField(
                "pressure", decayed_adstock + (1 - decay_rate) * current["amount"]
            ),
        )

    return aggregate(
        history,
        array().cast("array<struct<day: date, amount: double, pressure: double>>"),
        append_day,
    )


def _build_normal_equations(
    responses: DataFrame, modelled_days: DataFrame, channels: list[str]
) -> NormalEquations:
    """Compute the Gram matrix of (channel responses, baseline features, revenue) for each shape and fold."""
    channel_responses = sort_array(collect_list(struct("channel", "response")))[
        "response"
    ]
    daily_responses = responses.groupBy(*_SHAPE_COLUMNS, "day").agg(
        channel_responses.alias("responses")
    )

    years = datediff("day", modelled_days.select(F.min("day")).scalar()) / 365.25
    fourier_terms = [
        expr(f"{func}({harmonic} * 2 * pi() * years)")
        for harmonic in (1, 2)
        for func in ("sin", "cos")
    ]
    baseline_features = [
        lit(1.0),
        "years",
        *fourier_terms,
        *calendar_features("day").values(),
    ]
    terms = concat(
        "responses", array(*baseline_features, col("revenue").cast("double"))
    )
    training_data = daily_responses.join(
        modelled_days.withColumn("years", years), "day"
    ).withColumn("terms", terms)

    outer_product = array_to_vector(
        expr("flatten(transform(terms, a -> transform(terms, b -> a * b)))")
    )
    fold = expr(f"pmod(unix_date(day) div {_DAYS_PER_BLOCK}, {_FOLDS})").alias("fold")
    num_terms = len(channels) + len(baseline_features) + 1
    equations: NormalEquations = {}
    gram_rows = (
        training_data.groupBy(*_SHAPE_COLUMNS, fold)
        .agg(Summarizer.sum(outer_product))
        .collect()
    )
    for decay_rate, saturation, _, flat_gram in sorted(
        gram_rows, key=lambda row: row[:3]
    ):
        equations.setdefault((decay_rate, saturation), []).append(
            flat_gram.toArray().reshape(num_terms, num_terms)
        )
    return equations


def _select_best_fit(equations: NormalEquations, num_channels: int) -> _AttributionFit:
    """Select the shape and ridge penalty with the lowest holdout error, or the baseline if the gain is not significant."""
    if not equations:
        return _AttributionFit([0.0] * num_channels)
    first_shape_grams = next(iter(equations.values()))
    baseline_errors = _holdout_errors(
        [gram[num_channels:, num_channels:] for gram in first_shape_grams], 0, 0.0
    )
    errors = {
        (shape, penalty): _holdout_errors(fold_grams, num_channels, penalty)
        for shape, fold_grams in equations.items()
        for penalty in RIDGE_PENALTIES
    }
    shape, penalty = min(errors, key=lambda candidate: errors[candidate].sum())

    def rmse(squared_errors: np.ndarray) -> float:
        return float(
            np.sqrt(
                max(squared_errors.sum(), 0.0)
                / sum(first_shape_grams)[num_channels, num_channels]
            )
        )

    gains = baseline_errors - errors[shape, penalty]
    if len(gains) < 2 or gains.mean() <= _STANDARD_ERRORS * gains.std(ddof=1) / np.sqrt(
        len(gains)
    ):
        return _AttributionFit(
            [0.0] * num_channels,
            error=rmse(baseline_errors),
            baseline_error=rmse(baseline_errors),
        )
    effects = _solve_nonnegative_ridge(sum(equations[shape]), num_channels, penalty)[
        :num_channels
    ]
    return _AttributionFit(
        effects.tolist(), shape, rmse(errors[shape, penalty]), rmse(baseline_errors)
    )


def _solve_nonnegative_ridge(
    gram: np.ndarray, num_channels: int, penalty: float
) -> np.ndarray:
    """Solve for all least-squares coefficients, with a ridge penalty and non-negativity constraint on the channels."""
    baseline_idx = np.arange(num_channels, len(gram) - 1)
    other_idx = np.r_[:num_channels, len(gram) - 1]
    # Partial out the baseline so that coordinate descent only has to solve for the channel coefficients.
    baseline_coefs = (
        np.linalg.pinv(gram[np.ix_(baseline_idx, baseline_idx)], rcond=1e-10)
        @ gram[np.ix_(baseline_idx, other_idx)]
    )
    reduced_gram = (
        gram[np.ix_(other_idx, other_idx)]
        - gram[np.ix_(other_idx, baseline_idx)] @ baseline_coefs
        + penalty * np.eye(num_channels + 1)
    )

    effects = np.zeros(num_channels)
    for _ in range(_SWEEPS):
        previous_effects = effects.copy()
        for channel in range(num_channels):
            step = (
                reduced_gram[channel, -1] - reduced_gram[channel, :-1] @ effects
            ) / reduced_gram[channel, channel]
            effects[channel] = max(effects[channel] + step, 0.0)
        if np.allclose(effects, previous_effects, rtol=_TOLERANCE):
            break
    return np.concatenate(
        [effects, baseline_coefs[:, -1] - baseline_coefs[:, :-1] @ effects]
    )


def _holdout_errors(
    fold_grams: list[np.ndarray], num_channels: int, penalty: float
) -> np.ndarray:
    """Return each fold's sum of squared errors in daily revenue, using a model fitted on the other folds."""
    total_gram = sum(fold_grams)
    residual_weights = [
        np.append(
            _solve_nonnegative_ridge(total_gram - gram, num_channels, penalty), -1.0
        )
        for gram in fold_grams
    ]
    return np.array(
        [
            weights @ gram @ weights
            for weights, gram in zip(residual_weights, fold_grams)
        ]
    )
