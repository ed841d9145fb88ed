"""Unit tests for the models, using hand-computed expected values."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import create_df, collect_sorted_rows
from tillbook.models import marts
from tillbook.models.orders import (
    enrich_lines,
    order_fact,
    build_order_fact_batch,
    order_totals,
)
from tillbook.models.staging import stage_marketing_spend
from tillbook.schemas import CUSTOMERS, MARKETING_SPEND, ORDER_ITEMS, ORDERS, PRODUCTS


def create_order_fact_df(spark, *orders):
    """Build an order fact from (customer, time, amount) tuples. A None amount creates an order with no line items."""
    indexed_orders = list(enumerate(orders))
    item_rows = [
        (i, i, 1, 1, amount)
        for i, (_, _, amount) in indexed_orders
        if amount is not None
    ]
    order_rows = [
        (i, customer, time, "cancelled") for i, (customer, time, _) in indexed_orders
    ]
    return order_fact(
        create_df(spark, ORDERS, order_rows),
        order_totals(create_df(spark, ORDER_ITEMS, item_rows)),
    )


def test_line_items_use_own_unit_price_and_keep_unmatched_products(spark):
    items_df = create_df(
        spark,
        ORDER_ITEMS,
        [(1, 1, 1, 2, "2.50"), (2, 1, 1, 3, "2.50"), (3, 2, 9, 3, "2.50")],
    )
    products_df = create_df(
        spark, PRODUCTS, [(1, "Kettle", "Home", "99", 0), (2, "Unsold", "Home", "1", 0)]
    )

    enriched = collect_sorted_rows(
        enrich_lines(items_df, products_df),
        "order_item_id",
        "product_name",
        "item_total_ngn",
    )
    assert enriched == [(1, "Kettle", 5), (2, "Kettle", 7.5), (3, None, 7.5)]
    assert collect_sorted_rows(order_totals(items_df)) == [
        (1, 12.5, 5, 1),
        (2, 7.5, 3, 1),
    ]
    assert [
        row[-3:]
        for row in collect_sorted_rows(marts.product_performance(products_df, items_df))
    ] == [(5, 1, 12.5), (0, 0, 0)]


def test_order_fact_batch_contains_only_batch_orders(spark):
    items_df = create_df(spark, ORDER_ITEMS, [(i, i, 1, 1, i) for i in range(1, 5)])
    batch_df = create_df(
        spark, ORDERS, [(i, 1, "2026-01-01", "paid") for i in (2, 4, 6)]
    )
    assert collect_sorted_rows(
        build_order_fact_batch(batch_df, items_df), "order_id", "order_total_ngn"
    ) == [(2, 2), (4, 4), (6, 0)]


def test_marts_count_empty_orders_and_zero_fill_customers_without_orders(spark):
    customers_df = create_df(
        spark,
        CUSTOMERS,
        [(i, "Someone", None, None, None, "2026-06-01") for i in (1, 2)],
    )
    fact_df = create_order_fact_df(
        spark, (1, "2026-01-01 09:00", 100), (1, "2026-01-01 17:00", None)
    )

    assert [
        row[6:]
        for row in collect_sorted_rows(marts.customer_360(customers_df, fact_df))
    ] == [
        (2, 100, 50.0, datetime(2026, 1, 1, 9), datetime(2026, 1, 1, 17)),
        (0, 0, 0.0, None, None),
    ]
    assert collect_sorted_rows(marts.daily_revenue(fact_df)) == [
        (date(2026, 1, 1), 2, 1, 100, 50.0, 1)
    ]
    assert marts.daily_revenue(fact_df, grain="timestamp").count() == 2
    with pytest.raises(ValueError, match="grain"):
        marts.daily_revenue(fact_df, grain="week")


def test_monthly_growth_skips_empty_months_and_avoids_double_rounding(spark):
    revenue_by_month = {
        "01": 100,
        "03": 150,
        "04": 0,
        "05": 10_000_000,
        "06": 11_234_496,
    }
    growth_df = marts.monthly_revenue_growth(
        create_order_fact_df(
            spark,
            *(
                (1, f"2026-{month}-15", amount)
                for month, amount in revenue_by_month.items()
            ),
        )
    )
    assert [row[-1] for row in collect_sorted_rows(growth_df)] == [
        None,
        50,
        -100,
        None,
        Decimal("12.34"),
    ]


def test_rfm_segment_boundaries(spark):
    as_of = date(2026, 12, 31)
    expected = {
        (30, 5): "Frequency Recent Customer",
        (-1, 5): "Frequency Recent Customer",
        (31, 5): "Repeat Customer",
        (30, 4): "Repeat Customer",
        (90, 2): "Repeat Customer",
        (90, 1): "Needs Attention",
        (91, 9): "other",
    }
    orders = [
        (i, as_of - timedelta(days), 1)
        for i, (days, count) in enumerate(expected)
        for _ in range(count)
    ]
    segments = collect_sorted_rows(
        marts.rfm_segments(create_order_fact_df(spark, *orders), as_of),
        "recency_days",
        "frequency",
        "customer_segment",
    )
    assert {(days, count): segment for days, count, segment in segments} == expected


def test_campaign_ratios_are_computed_from_totals(spark):
    daily_rows = [
        ("a", "No conversions", "2026-01-01", 1, 8, 0),
        ("b", "No counts", "2026-01-01", 1, None, None),
        ("c", "Some counts", "2026-01-01", 10, 5, 1),
        ("c", "Some counts", "2026-01-02", 10, None, None),
        ("c", "Was renamed", "2026-01-03", 3, 1, 1),
    ]
    spend_df = create_df(
        spark,
        MARKETING_SPEND,
        [(*row[:2], "Search", *row[2:], "2026-02-01") for row in daily_rows],
    )
    assert [
        row[3:]
        for row in collect_sorted_rows(
            marts.marketing_performance(stage_marketing_spend(spend_df))
        )
    ] == [
        (8, 0, 1, Decimal("0.13"), None, 0),
        (None, None, 1, None, None, None),
        (5, 1, 20, 4, 20, 20),
        (1, 1, 3, 3, 3, 100),
    ]
