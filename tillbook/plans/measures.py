"""Control totals that jobs compute on their output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, lit

from tillbook.functions.money import MONEY_TYPE
from tillbook.schemas import ORDER_ITEMS, PAYMENTS, PRODUCTS, Table

_CORE_VALUE_EXPRS = {
    PRODUCTS.name: "price",
    ORDER_ITEMS.name: "quantity * unit_price",
    PAYMENTS.name: "amount",
}


def core_totals(df: DataFrame, table: Table) -> DataFrame:
    """Return one row with a core table's row count, null count and sum of prices, line values or payment amounts."""
    return df.select(*core_measures(df, table))


def core_measures(df: DataFrame, table: Table) -> list[Column]:
    """Return the aggregate expressions of :func:`core_totals`, so they can be computed during an existing scan."""
    null_count_expr = " + ".join(f"count_if({column} IS NULL)" for column in df.columns)
    return [
        lit(table.name).alias("table_name"),
        count("*").alias("row_count"),
        expr(null_count_expr).alias("empty_fields"),
        expr(f"zeroifnull(sum({_CORE_VALUE_EXPRS.get(table.name, 0)}))")
        .cast(MONEY_TYPE)
        .alias("value_ngn"),
    ]
