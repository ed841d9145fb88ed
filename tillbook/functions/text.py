"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import collate, lit, lower, nullif, regexp_replace, trim


def lower_case(column: str) -> Column:
    """Lowercase text using the Unicode root locale, regardless of the executors' locale."""
    return collate(lower(collate(column, "UNICODE")), "UTF8_BINARY")


def normalise_text(column: str) -> Column:
    """Normalise text for matching: lowercase, collapse whitespace, trim, and convert empty strings to null."""
    return nullif(trim(regexp_replace(lower_case(column), r"\s+", " ")), lit(""))
