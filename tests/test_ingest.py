"""Test payload parsing and derived data. Malformed payloads are synthetic."""

import random
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr

from tests.support import (
    assert_matches_sql,
    make_export_rows,
    create_df,
    instant,
    make_rate_body,
    collect_sorted_rows,
)
from tillbook.ingest import derive, queries, rates
from tillbook.ingest.exports import suspect_records
from tillbook.models.plain_sql import ORDER_FACT_SQL
from tillbook.quality.exports import find_record_violations
from tillbook.schemas import (
    EXCHANGE_RATES,
    EXPORT_RECORDS,
    ORDERS,
    PAYMENT_METHODS,
    PRODUCTS,
    RATE_RESPONSES,
    SETTLED_ORDER_STATUSES,
    SHEET_RESPONSES,
)
from tillbook.sources.tables import read_table

RECEIVED_AT = "2026-12-05 12:00:00"


def create_responses_df(spark, table, *bodies):
    return create_df(
        spark,
        table,
        [
            (response_id, "USD", RECEIVED_AT, body)
            for response_id, body in enumerate(bodies)
        ],
    )


def test_suspect_records_prefilter_misses_no_violations(spark, monkeypatch):
    rng = random.Random(9)
    valid_records = {
        "shop_customers": f"9,{'n' * 120},a@mail.example,Ikeja,,2025-02-28",
        "shop_products": "999999999999999999,Pan,Home,99999999.99,999999999",
        "shop_orders": "10,9,2024-10-31 23:59:59,paid",
        "shop_order_items": "1,2,3,10,1.00",
        "shop_payments": "1,2,card,10.50,failed,2025-04-30 20:00:00",
    }

    def inject_typo(text):
        position = rng.randrange(len(text) + 1)
        return (
            text[:position]
            + rng.choice([*'0123469-,". \n', ""])
            + text[position + rng.randrange(2) :]
        )

    load = {
        name: [inject_typo(text) for _ in range(3000)]
        for name, text in valid_records.items()
    }
    records_df = create_df(
        spark, EXPORT_RECORDS, make_export_rows({"2027-01-01": load})
    )
    violations = collect_sorted_rows(find_record_violations(records_df))
    assert 0 < len(violations) and suspect_records(records_df).count() < 12_000

    monkeypatch.setattr("tillbook.quality.exports.suspect_records", lambda df: df)
    assert violations == collect_sorted_rows(find_record_violations(records_df))


def test_invalid_rate_responses_have_rejection_reasons(spark):
    bodies = [
        make_rate_body(time=None),
        "<html>",
        make_rate_body(result="error"),
        make_rate_body(rates={}),
        make_rate_body(1e8),
        make_rate_body(time="soon"),
    ]
    validated_rows = collect_sorted_rows(
        rates.validate_responses(create_responses_df(spark, RATE_RESPONSES, *bodies))
    )
    assert validated_rows[0][3:] == (True, 1500.5, instant(RECEIVED_AT), True, None)
    assert [row[-1] for row in validated_rows[1:]] == [
        "body is not a JSON object with rates",
        "result is not success",
        "no rate for NGN",
        "rate is not a readable decimal(14,6)",
        "update time is not readable",
    ]


def test_quote_currency_is_configurable_and_rate_is_rounded_without_float_error(spark):
    # As a double this number is 1500.0000005, which would be rounded up.
    raw_df = create_responses_df(
        spark,
        RATE_RESPONSES,
        '{"result": "success", "rates": {"EUR": 1500.00000049999999999}}',
    )
    assert collect_sorted_rows(rates.validate_responses(raw_df, "EUR"), "rate") == [
        (Decimal("1500.000000"),)
    ]
    with pytest.raises(ValueError, match="currency code"):
        rates.validate_responses(raw_df, "EURO")


def test_defaults_apply_only_to_missing_columns(spark):
    products_df = create_df(spark, PRODUCTS, [(1, "Kettle", "Home", 1, None)])
    assert collect_sorted_rows(
        derive.with_defaults(products_df, PRODUCTS), "stock_qty"
    ) == [(None,)]
    assert collect_sorted_rows(
        derive.with_defaults(products_df.drop("stock_qty"), PRODUCTS), "stock_qty"
    ) == [(0,)]
    with pytest.raises(ValueError, match="no default for price"):
        derive.with_defaults(products_df.drop("price"), PRODUCTS)

    partial_df = create_df(
        spark, EXCHANGE_RATES, [(1, "USD", "NGN", 1, None, None)]
    ).drop("fetched_at", "source")
    result_df = derive.with_defaults(partial_df, EXCHANGE_RATES, instant(RECEIVED_AT))
    assert collect_sorted_rows(result_df) == [
        (1, "USD", "NGN", 1, instant(RECEIVED_AT), "rates.example")
    ]


@pytest.mark.parametrize("shop", ["small_shop", "awkward_shop"])
def test_derived_payments_are_consistent_with_orders(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    payments_df = queries.derive_payments(spark, data_dir)
    expected_sql = f"SELECT order_id AS payment_id, order_id, order_total_ngn AS amount FROM ({ORDER_FACT_SQL})"
    assert_matches_sql(
        payments_df.select("payment_id", "order_id", "amount"), data_dir, expected_sql
    )

    orders_df = read_table(spark, data_dir, ORDERS).withColumnRenamed(
        "status", "order_status"
    )
    for row in (
        payments_df.join(orders_df, "order_id")
        .withColumn("delay", expr("paid_at - order_date"))
        .collect()
    ):
        assert row.method in PAYMENT_METHODS
        if row.order_status in SETTLED_ORDER_STATUSES:
            assert row.status == "successful" and row.delay / timedelta(
                minutes=1
            ) in range(2, 121)
        else:
            assert row.status in ("pending", "failed") and row.paid_at is None
