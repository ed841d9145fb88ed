"""Tests for reports and checks, using small hand-computed cases. All customer data is fictional."""

from datetime import date
from decimal import Decimal

from tests.support import collect_sorted_rows, write_data_dir
from tillbook.reports import queries as reports
from tillbook.schemas import (
    CUSTOMERS,
    EXCHANGE_RATES,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
)


def test_sales_cube_counts_distinct_orders_and_distinguishes_subtotals_from_nulls(
    spark, tmp_path
):
    tables = {
        CUSTOMERS: [(1, "A", None, None, "Lagos", "2026-01-01")],
        PRODUCTS: [(1, "Pan", "Home", 1, 1), (2, "Ball", "Sport", 1, 1)],
        ORDERS: [(1, 1, "2026-01-31 23:59", "paid"), (2, 9, "2026-02-01", "paid")],
        ORDER_ITEMS: [
            (1, 1, 1, 2, 10),
            (2, 1, 2, 1, 5),
            (3, 2, 1, 1, 7),
            (4, 2, 9, 3, 1),
            (5, 9, 1, 50, 50),
        ],
    }
    cube = collect_sorted_rows(
        reports.report_sales_cube(spark, write_data_dir(tmp_path, tables))
    )
    assert {row[0] for row in cube} == set(range(16))
    assert [row for row in cube if row[0] in (7, 11, 13, 15)] == [
        (7, date(2026, 1, 1), None, None, None, 3, 1, 25),
        (7, date(2026, 2, 1), None, None, None, 4, 1, 10),
        (11, None, None, None, None, 3, 1, 3),
        (11, None, "Home", None, None, 3, 2, 27),
        (11, None, "Sport", None, None, 1, 1, 5),
        (13, None, None, None, None, 4, 1, 10),
        (13, None, None, "Lagos", None, 3, 1, 25),
        (15, None, None, None, None, 7, 2, 35),
    ]


def test_revenue_bridge_decomposes_change_into_price_volume_and_assortment(
    spark, tmp_path
):
    # Product 1 goes from 3 units (revenue 10) to 2 units (revenue 9), product 2 stops selling,
    # and a product missing from the products table starts selling.
    tables = {
        PRODUCTS: [(1, "Pan", "Home", 1, 1), (2, "Pot", "Home", 1, 1)],
        ORDERS: [
            (1, 1, "2026-01-31", "paid"),
            (2, 1, "2026-03-01", "cancelled"),
            (3, 1, "2026-04-01", "paid"),
        ],
        ORDER_ITEMS: [
            (1, 1, 1, 2, 3),
            (2, 1, 1, 1, 4),
            (3, 1, 2, 1, 5),
            (4, 2, 1, 2, 4.5),
            (5, 2, 9, 1, 7),
        ],
    }
    assert collect_sorted_rows(
        reports.revenue_growth_bridge(spark, write_data_dir(tmp_path, tables))
    ) == [
        (date(2026, 3, 1), None, date(2026, 1, 1), 7, 0, 0, 0, 7),
        (
            date(2026, 3, 1),
            "Home",
            date(2026, 1, 1),
            9,
            15,
            Decimal("2.33"),
            Decimal("-3.33"),
            -5,
        ),
        (date(2026, 4, 1), None, date(2026, 3, 1), 0, 7, 0, 0, -7),
        (date(2026, 4, 1), "Home", date(2026, 3, 1), 0, 9, 0, 0, -9),
    ]


def test_segment_migration_reflects_new_orders_and_elapsed_time(spark, tmp_path):
    # Customer 1 has five orders and a recency of 30 days at the end of September.
    # Customer 2 has one order and a recency of 90 days at year end.
    orders = [
        *((order_id, 1, "2026-08-31", "paid") for order_id in range(5)),
        (5, 2, "2026-10-02", "cancelled"),
    ]
    assert collect_sorted_rows(
        reports.rfm_segment_migration(spark, write_data_dir(tmp_path, {ORDERS: orders}))
    ) == [
        (date(2026, 8, 31), "No Orders", "Frequency Recent Customer", 1),
        (
            date(2026, 9, 30),
            "Frequency Recent Customer",
            "Frequency Recent Customer",
            1,
        ),
        (date(2026, 10, 31), "Frequency Recent Customer", "Repeat Customer", 1),
        (date(2026, 10, 31), "No Orders", "Needs Attention", 1),
        (date(2026, 11, 30), "Needs Attention", "Needs Attention", 1),
        (date(2026, 11, 30), "Repeat Customer", "other", 1),
        (date(2026, 12, 31), "Needs Attention", "Needs Attention", 1),
        (date(2026, 12, 31), "other", "other", 1),
    ]


def test_tied_customers_share_lower_quintile(spark, tmp_path):
    orders = [
        (1, "12-01", 10),
        (2, "12-01", 20),
        (3, "12-21", 20),
        (4, "12-30", 0),
        (4, "12-31", 5),
    ]
    tables = {
        ORDERS: [
            (order_id, customer_id, f"2026-{day}", "paid")
            for order_id, (customer_id, day, _) in enumerate(orders)
        ],
        ORDER_ITEMS: [
            (order_id, order_id, 1, 1, amount)
            for order_id, (*_, amount) in enumerate(orders)
        ],
    }
    assert collect_sorted_rows(
        reports.rfm_quintile_scores(spark, write_data_dir(tmp_path, tables))
    ) == [
        (1, 30, 1, 10, 1, 1, 2),
        (2, 30, 1, 20, 1, 1, 3),
        (3, 10, 1, 20, 3, 1, 3),
        (4, 0, 2, 5, 4, 4, 1),
    ]


def test_abc_class_uses_cumulative_share_of_higher_ranked_products(spark, tmp_path):
    tables = {
        PRODUCTS: [(product_id, "Pan", "Home", 1, 1) for product_id in range(1, 7)],
        ORDER_ITEMS: [
            (product_id, 1, product_id, 1, amount)
            for product_id, amount in {1: 15, 2: 65, 3: 15, 4: 5, 9: 99}.items()
        ],
    }
    assert collect_sorted_rows(
        reports.product_abc_classes(spark, write_data_dir(tmp_path, tables))
    ) == [
        (1, 15, 2, 80, "A"),
        (2, 65, 1, 65, "A"),
        (3, 15, 3, 95, "B"),
        (4, 5, 4, 100, "C"),
        (5, 0, 5, 100, "C"),
        (6, 0, 6, 100, "C"),
    ]


def test_rate_calendar_forward_fills_last_positive_rate(spark, tmp_path):
    observations = [
        (1, 150, "01 23:59"),
        (2, 100, "01 23:59"),
        (3, 999, "01 08:00"),
        (4, 0, "02 12:00"),
        (5, 110.005, "04 00:00"),
    ]
    rates = [
        (rate_id, "USD", "NGN", rate, f"2026-03-{time}", "test")
        for rate_id, rate, time in observations
    ]
    calendar = collect_sorted_rows(
        reports.daily_rate_calendar(
            spark, write_data_dir(tmp_path, {EXCHANGE_RATES: rates})
        )
    )
    assert [row[2:] for row in calendar] == [
        (date(2026, 3, 1), 3, 100, 0, None),
        (date(2026, 3, 2), 0, 100, 1, 0),
        (date(2026, 3, 3), 0, 100, 2, 0),
        (date(2026, 3, 4), 1, Decimal("110.005"), 0, Decimal("10.01")),
    ]


def test_identity_groups_match_transitively_and_ignore_blank_keys(spark, tmp_path):
    customers = [
        (5, "Ada Obi", "ADA@mail.example", "Aba", "Abia"),
        (3, "A. Obi", " ada@mail.example", "Jos", "Plateau"),
        (8, "a.  obi", None, "JOS ", "Plateau"),
        (1, "Ádá Obi", "", "Aba", "Abia"),
        (2, "Bo", "", "", "Abia"),
        (4, "Bo", None, "", "Abia"),
    ]
    tables = {
        CUSTOMERS: [(*customer, "2026-01-01") for customer in customers],
        ORDERS: [(1, 5, "2026-01-01", "paid"), (2, 8, "2026-01-01", "cancelled")],
        ORDER_ITEMS: [(1, 1, 1, 2, 10), (2, 2, 1, 1, 1)],
    }
    assert collect_sorted_rows(
        reports.customer_identity_groups(spark, write_data_dir(tmp_path, tables))
    ) == [
        (1, 1, 1, 0, 0),
        (2, 2, 1, 0, 0),
        (3, 3, 3, 2, 21),
        (4, 4, 1, 0, 0),
        (5, 3, 3, 2, 21),
        (8, 3, 3, 2, 21),
    ]
