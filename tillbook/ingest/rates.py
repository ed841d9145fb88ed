"""Parse and validate the exchange-rate provider's JSON responses into rate observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    expr,
    from_json,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    when,
)

from tillbook.functions.parsing import (
    is_well_formed,
    parse_timestamp,
    parse_json_object,
    parse_value,
    quote_json_numbers,
)
from tillbook.operators.relational import pushdown_barrier
from tillbook.operators.running import with_running_aggregates
from tillbook.schemas import RATE_PROVIDER

HOME_CURRENCY = "NGN"

_RATE_TYPE = "decimal(14,6)"
_CODE_LENGTH = 3
_RESPONSE_COLUMNS = ["response_id", "base_currency", "received_at"]
# Matches a stringified double that is a rounding tie at six decimal places or uses scientific notation.
_ROUNDING_TIE_PATTERN = r"\.(?:\d{6}5\b|\d++E)"


def _parse_responses(responses: DataFrame, rates_type: str) -> DataFrame:
    """Extract ``result``, the update time and ``rates`` from each body. They are valid only if ``readable`` is true.

    Rates are parsed as strings so that one bad value does not invalidate the response's other rates. JSON
    numbers are still converted through a double, which affects rounding only if it moves a value exactly
    onto a tie. In that rare case, the body is reparsed with its numbers quoted.
    """
    document = parse_json_object(
        "body", f"result string, time_last_update_utc string, rates {rates_type}"
    )
    rates = col("document.rates")
    exact_rates = from_json(quote_json_numbers("body"), f"rates {rates_type}")["rates"]
    return responses.withColumn("document", pushdown_barrier(document)).select(
        *_RESPONSE_COLUMNS,
        is_well_formed("document").alias("readable"),
        "document.result",
        "document.time_last_update_utc",
        pushdown_barrier(
            when(
                rates.cast("string").rlike(_ROUNDING_TIE_PATTERN), exact_rates
            ).otherwise(rates)
        ).alias("rates"),
    )


def explode_rates(responses: DataFrame) -> DataFrame:
    """Explode well-formed responses into one row per quote currency. ``rate`` is null for unparseable values.

    If a currency code is duplicated within a response, its last value is used.
    """
    payloads = _parse_responses(responses, "map<string, string>").where("readable")
    reversed_rates = payloads.selectExpr(
        "*", "reverse(map_keys(rates)) AS codes", "reverse(map_values(rates)) AS quotes"
    )
    exploded = reversed_rates.withColumn(
        "quote_currency", explode(array_distinct("codes"))
    )
    quotes = exploded.withColumn(
        "quote", expr("element_at(quotes, int(array_position(codes, quote_currency)))")
    )
    rate = parse_value("quote", _RATE_TYPE).alias("rate")
    return quotes.select(
        "response_id",
        "base_currency",
        "result",
        "time_last_update_utc",
        "quote_currency",
        rate,
    )


def resolve_fetched_at(payloads: DataFrame) -> DataFrame:
    """Add ``fetched_at`` from the provider's update time, falling back to ``received_at`` if it is null or empty.

    An unparseable update time yields null. ``used_fallback`` flags the rows that use ``received_at``.
    """
    is_blank = expr("coalesce(time_last_update_utc, '') = ''")
    fetched_at = when(is_blank, col("received_at")).otherwise(
        parse_timestamp("time_last_update_utc")
    )
    return payloads.withColumns({"fetched_at": fetched_at, "used_fallback": is_blank})


def validate_responses(responses: DataFrame, quote: str = HOME_CURRENCY) -> DataFrame:
    """Validate each response, returning either its ``quote`` rate and timestamp or a ``reject_reason``."""
    if not quote.isalnum() or len(quote) > _CODE_LENGTH:
        raise ValueError(
            f"a currency code has up to {_CODE_LENGTH} letters or digits, unlike {quote!r}"
        )
    # Restrict the schema to the requested currency so the parser can skip the others.
    payloads = _parse_responses(responses, f"struct<`{quote}`: string>")
    quotes = payloads.withColumn("quote", col("rates")[quote]).withColumn(
        "rate", parse_value("quote", _RATE_TYPE)
    )
    reject_reason = (
        when(~col("readable"), "body is not a JSON object with rates")
        .when(~col("result").eqNullSafe("success"), "result is not success")
        .when(isnull("quote"), f"no rate for {quote}")
        .when(isnull("rate"), f"rate is not a readable {_RATE_TYPE}")
        .when(isnull("fetched_at"), "update time is not readable")
        .when(
            length("base_currency") > _CODE_LENGTH,
            f"base currency is longer than {_CODE_LENGTH}",
        )
    )
    validated = resolve_fetched_at(quotes).withColumn("reject_reason", reject_reason)
    return validated.selectExpr(
        *_RESPONSE_COLUMNS,
        "reject_reason IS NULL AS accepted",
        *(
            f"if(reject_reason IS NULL, {column}, NULL) AS {column}"
            for column in ("rate", "fetched_at", "used_fallback")
        ),
        "reject_reason",
    )


def build_rate_history_rows(
    validated: DataFrame, last_id: int, quote: str = HOME_CURRENCY
) -> DataFrame:
    """Build history rows from accepted responses, including duplicates, with sequential IDs after ``last_id``.

    IDs are assigned in arrival order because downstream consumers treat the highest ID as the latest correction.
    """
    # Duplicate responses are interchangeable; the tiebreaker only lets them be distributed across tasks.
    accepted = validated.where("accepted").withColumn(
        "copy", monotonically_increasing_id()
    )
    numbered = with_running_aggregates(
        accepted,
        order_by=["received_at", "response_id", "copy"],
        sum_before={"earlier": lit(1)},
    )
    return numbered.select(
        (col("earlier") + last_id + 1).alias("id"),
        "base_currency",
        lit(quote).alias("quote_currency"),
        "rate",
        "fetched_at",
        lit(RATE_PROVIDER).alias("source"),
    )
