"""Staging models that expose each raw table with the column names that downstream models rely on.

They do not filter, cast or deduplicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.schemas import Table

STAGED_SPEND_COLUMNS = (
    "campaign_id",
    "campaign_name",
    "channel",
    "spend_date",
    "clicks",
    "conversions",
    "amount_ngn AS marketing_spend_ngn",
)


def stage_table(table: Table, raw_df: DataFrame) -> DataFrame:
    """Select only the declared columns, in order, so new upstream columns do not propagate to the models."""
    return raw_df.select(*table.columns)


def stage_marketing_spend(raw_df: DataFrame) -> DataFrame:
    """Stage daily campaign spend, dropping the load timestamp and renaming the amount to ``marketing_spend_ngn``."""
    return raw_df.selectExpr(*STAGED_SPEND_COLUMNS)
