"""Test the core table CSV export: rows scanned and totals for edge-case rows. All customer data is synthetic."""

import pytest

from tests.support import collect_sorted_rows, write_data_dir
from tillbook.plans import core_export
from tillbook.plans.core_export import export_core_dataset
from tillbook.schemas import (
    CORE_TABLES,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
)
from tillbook.sources.csv_files import read_export_id, read_export

SHOP_TABLES = {
    CUSTOMERS: [(1, "Ada Obi", "ada@example.com", "Ikeja", "Lagos", "2026-01-01")],
    PRODUCTS: [(1, "Kettle", "Home", 3, 1)],
    ORDERS: [(1, 1, "2026-01-02", "paid")],
    ORDER_ITEMS: [(item_id, 1, 1, 2, 9) for item_id in range(1000)],
}


@pytest.fixture
def export(spark, tmp_path):
    """Provide a function that exports the given tables to ``tmp_path / "out"`` and returns totals by table."""

    def run_export(tables):
        totals_df = export_core_dataset(
            spark, write_data_dir(tmp_path / "shop", tables), str(tmp_path / "out")
        )
        return {
            name: tuple(metrics) for name, *metrics in collect_sorted_rows(totals_df)
        }

    return run_export


def test_order_items_are_scanned_once_from_source_and_once_from_export(export, work_of):
    totals = {}
    row_counts = work_of(lambda: totals.update(export(SHOP_TABLES)))
    assert (row_counts["read"] // 1000, row_counts["wrote"] // 1000) == (2, 1)
    assert (totals[ORDER_ITEMS.name], totals[PAYMENTS.name]) == (
        (1000, 0, 6000),
        (1, 0, 6000),
    )


def test_recomputed_order_items_are_not_double_counted(export, monkeypatch):
    def read_as_if_recomputed(spark, export_dir, table):
        df = read_export(spark, export_dir, table)
        return df.union(df) if "_incoming" in export_dir else df

    monkeypatch.setattr(core_export, "read_export", read_as_if_recomputed)
    assert export(SHOP_TABLES)[ORDER_ITEMS.name] == (1000, 0, 6000)


def test_totals_with_nulls_and_duplicate_ids(export):
    edge_case_orders = [
        (None, 1, "2026-01-02", "paid"),
        (2, None, "2026-01-02", "paid"),
        (3, 1, None, None),
    ]
    edge_case_items = [
        (None, 1, 1, 1, 9),
        (2, None, 1, 1, 9),
        (3, 1, None, 1, 9),
        (4, 2, 1, 1, 9),
        (5, 3, 1, None, 9),
    ]
    overrides = {
        PRODUCTS: [*SHOP_TABLES[PRODUCTS] * 2, (2, "", "Home", None, 1)],
        ORDERS: SHOP_TABLES[ORDERS] * 2 + edge_case_orders,
        ORDER_ITEMS: [
            (1, 1, 1, 2, 9),
            (1, 1, 1, 2, 9),
            *edge_case_items,
            (6, 3, 2, 1, 9),
        ],
    }
    assert export(SHOP_TABLES | overrides) == {
        CUSTOMERS.name: (1, 0, 0),
        PRODUCTS.name: (3, 2, 6),
        ORDERS.name: (4, 3, 0),
        ORDER_ITEMS.name: (9, 5, 30),
        PAYMENTS.name: (4, 3, 60),
    }


@pytest.mark.parametrize(
    ("empty", "payments"),
    [(ORDER_ITEMS, 1), (CUSTOMERS, 0)],
    ids=["lines", "customers"],
)
def test_empty_source_table_exports_no_order_items(export, tmp_path, empty, payments):
    totals = export(SHOP_TABLES | {empty: []})
    assert (totals[ORDER_ITEMS.name], totals[PAYMENTS.name]) == (
        (0, 0, 0),
        (payments, 0, 0),
    )
    assert not list((tmp_path / "out" / f"{ORDER_ITEMS.name}.csv").glob("*.csv"))


def test_interrupted_payments_commit_preserves_previous_export(
    spark, export, tmp_path, stop_at_commit
):
    def get_export_ids():
        return {
            read_export_id(spark, str(tmp_path / "out"), table.name)
            for table in CORE_TABLES
        }

    export(SHOP_TABLES)
    previous_ids = get_export_ids()
    stop_at_commit(PAYMENTS.name)
    with pytest.raises(InterruptedError):
        export(SHOP_TABLES)
    assert get_export_ids() == previous_ids
