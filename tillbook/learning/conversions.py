"""Expected daily conversions per campaign."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from tillbook.functions.text import normalise_text
from tillbook.sources.folders import materialize

# Bounds on the prior strength: the conversions a campaign needs before its own rate outweighs its channel's.
_MIN_PRIOR, _MAX_PRIOR = 1.0, 1000.0


def expected_conversions(spend: DataFrame, cutoff: date) -> DataFrame:
    """Predict conversions for each campaign day with clicks on or after the cutoff, training on earlier days.

    Uses hierarchical shrinkage: channel rates shrink towards the global rate and campaign rates towards their
    channel's, so an unseen channel or campaign falls back to its parent rate. The shrinkage strength is
    estimated from the variance between campaigns within a channel, net of sampling noise (empirical Bayes).
    Channel names are normalised for case and whitespace before grouping.
    """
    clicked = spend.where("clicks > 0").withColumn(
        "medium", coalesce(normalise_text("channel"), lit(""))
    )
    train_df = clicked.where((col("spend_date") < cutoff) & (col("conversions") >= 0))
    totals = [
        F.sum(column).cast("double").alias(column)
        for column in ("clicks", "conversions")
    ]
    campaigns = materialize(train_df.groupBy("medium", "campaign_id").agg(*totals))

    global_rate = (
        campaigns.selectExpr("sum(conversions) / sum(clicks)").first()[0] or 0.0
    )
    channel_rate = (
        global_rate
        * (F.sum("conversions") + _MIN_PRIOR)
        / (F.sum("clicks") * global_rate + _MIN_PRIOR)
    )
    channels = materialize(
        campaigns.groupBy("medium").agg(channel_rate.alias("channel_rate"))
    )

    with_baseline = campaigns.join(channels, "medium").withColumn(
        "typical", expr("clicks * channel_rate")
    )
    variance = "try_divide(sum(pow(conversions - typical, 2) - conversions), sum(typical * typical))"
    prior = max(
        1 / max(with_baseline.selectExpr(variance).first()[0] or 0.0, 1 / _MAX_PRIOR),
        _MIN_PRIOR,
    )
    lifts = with_baseline.select(
        "medium",
        "campaign_id",
        ((col("conversions") + prior) / (col("typical") + prior)).alias("lift"),
    )

    scored = clicked.where(col("spend_date") >= cutoff).join(channels, "medium", "left")
    scored = scored.join(lifts, ["medium", "campaign_id"], "left")
    expected = (
        col("clicks")
        * coalesce("channel_rate", lit(global_rate))
        * coalesce("lift", lit(1.0))
    )
    return scored.select(
        "campaign_id",
        "spend_date",
        "channel",
        "clicks",
        "conversions",
        expected.alias("expected_conversions"),
    )
