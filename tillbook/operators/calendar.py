"""Operators for daily time series. With one row per day, size depends on the date range rather than data volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, date_sub, explode, expr, sequence, when


def fill_missing_dates(daily_df: DataFrame, date_col: str) -> DataFrame:
    """Add a row of nulls for each date missing between the first and last date. Expects one row per date."""
    next_date = expr(f"lead({date_col}) OVER (ORDER BY {date_col})")
    date_ranges = daily_df.withColumn(
        "_until", coalesce(date_sub(next_date, 1), date_col)
    )
    date_spine = date_ranges.withColumn("_day", explode(sequence(date_col, "_until")))
    is_input_row = col("_day") == col(date_col)
    return date_spine.select(
        col("_day").alias(date_col),
        *(
            when(is_input_row, col(column)).alias(column)
            for column in daily_df.columns
            if column != date_col
        ),
    )
