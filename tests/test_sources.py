"""Tests for source scans, the table store, scratch space, CSV files, the database and the catalog."""

import csv
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit
from tests.support import create_df, collect_sorted_rows
from tillbook.schemas import CUSTOMERS, MARKETING_SPEND, ORDERS, PAYMENTS, PRODUCTS
from tillbook.sources.catalog import register_table
from tillbook.sources.csv_files import read_csv, read_export, write_export
from tillbook.sources.folders import materialize, create_scratch_folder, scratch_scope
from tillbook.sources.store import TableStore
from tillbook.sources.tables import SchemaMismatch, read_table, scan_source, table_path


def test_scan_fails_on_unknown_table_missing_column_and_wrong_type(spark, tmp_path):
    drifted_df = (
        create_df(spark, ORDERS, []).drop("status").withColumn("customer_id", lit(1))
    )
    drifted_df.write.parquet(table_path(str(tmp_path), ORDERS))
    with pytest.raises(
        SchemaMismatch, match="customer_id is int, expected bigint; status is missing"
    ):
        scan_source(spark, str(tmp_path), ORDERS.name)
    with pytest.raises(ValueError, match="unknown table"):
        scan_source(spark, str(tmp_path), "orders")


def test_read_table_requires_exactly_one_matching_store(spark, tmp_path):
    def write_orders(store_name):
        with TableStore(spark, f"{tmp_path}/{store_name}").transaction() as txn:
            txn.replace(
                ORDERS.name, create_df(spark, ORDERS, [(1, 1, "2026-01-01", "paid")])
            )

    write_orders("core")
    assert read_table(spark, str(tmp_path), ORDERS).count() == 1
    assert read_table(spark, f"{tmp_path}/core", ORDERS).count() == 1
    with pytest.raises(LookupError, match="has no table shop_products"):
        read_table(spark, str(tmp_path), PRODUCTS)
    write_orders("extracted")
    with pytest.raises(LookupError, match="core and .*extracted"):
        read_table(spark, str(tmp_path), ORDERS)


def test_failed_transaction_leaves_committed_state_unchanged(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with store.transaction() as txn:
        txn.replace("numbers", spark.range(1))
    with pytest.raises(InterruptedError), store.transaction() as txn:
        txn.replace("numbers", spark.range(5))
        txn.mark("done", True)
        raise InterruptedError

    for reader in (store, TableStore(spark, str(tmp_path))):
        assert collect_sorted_rows(reader.read("numbers")) == [(0,)]
        assert reader.progress("done") is None
    assert len(store.superseded_folders()) == 1


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    partition_expr = expr("id div 10")
    with store.transaction() as txn:
        txn.replace("numbers", spark.range(0, 30, 5), partition_expr)
    folders_before = store.folders("numbers")
    snapshot_df = store.read("numbers")
    with store.transaction() as txn:
        txn.merge(
            "numbers",
            spark.range(11, 12),
            partition_expr,
            lambda existing_df, changes_df: existing_df.union(changes_df),
        )

    assert [
        old == new for old, new in zip(folders_before, store.folders("numbers"))
    ] == [True, False, True]
    assert (snapshot_df.count(), store.read("numbers").count()) == (6, 7)


def test_upsert_reads_are_consistent_across_compaction(spark, tmp_path):
    rng, store, expected, base_folders = (
        random.Random(2),
        TableStore(spark, str(tmp_path)),
        {},
        [],
    )
    for batch_id in range(7):
        keys = rng.sample(range(30), 5 if batch_id else 24)
        expected = {
            key: value for key, value in expected.items() if key != keys[0]
        } | dict.fromkeys(keys[1:], batch_id)
        df = spark.range(30).withColumn("batch", lit(batch_id))
        with store.transaction() as txn:
            txn.upsert(
                "numbers",
                df.where(df.id.isin(keys[1:])),
                ["id"],
                df.where(df.id == keys[0]),
            )
        assert collect_sorted_rows(store.read("numbers")) == sorted(expected.items())
        filtered_df = store.read("numbers", matching=spark.range(9))
        assert collect_sorted_rows(filtered_df) == [
            x for x in sorted(expected.items()) if x[0] < 9
        ]
        base_folders += store.folders("numbers")
    assert [base_folders.index(folder) for folder in base_folders] == [
        0,
        0,
        0,
        3,
        3,
        3,
        6,
    ]


@pytest.mark.parametrize("changed", [0, 10])
def test_upsert_tracks_row_counts_without_rereading_output(
    spark, tmp_path, work_of, changed
):
    base_df, changes_df = (
        materialize(spark.range(size).withColumn("value", lit(size)))
        for size in (100, changed)
    )
    with TableStore(spark, str(tmp_path)).transaction() as txn:
        assert work_of(lambda: txn.upsert("numbers", base_df, ["id"]))["read"] == 100
        assert (
            work_of(lambda: txn.upsert("numbers", changes_df, ["id"]))["read"]
            == changed
        )
        state = txn.progress("numbers_changes")
    assert (state["settled_rows"], state["changed_rows"]) == (100, changed)


def test_appended_batches_are_compacted_without_losing_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillbook.sources.store._MAX_LOOSE_BATCHES", 3)
    store = TableStore(spark, str(tmp_path))
    for i in range(7):
        with store.transaction() as txn:
            assert collect_sorted_rows(
                txn.append("numbers", spark.range(i, i + 1))
            ) == [(i,)]
    assert collect_sorted_rows(store.read("numbers")) == [(i,) for i in range(7)]
    assert len(store.folders("numbers")) == 3


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    with first_writer.transaction() as txn:
        txn.mark("writer", 1)
    with pytest.raises(FileExistsError), second_writer.transaction() as txn:
        txn.mark("writer", 2)


def test_scratch_scope_uses_checkpoint_dir_and_cleans_up_only_its_own_folders(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_dir = Path(create_scratch_folder(spark, "test"))
        assert scoped_dir.is_dir() and scoped_dir.parent == Path(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scoped_dir.exists()
    assert unscoped_df.count() == 3


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    rng = random.Random(6)
    alphabet = [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "\t",
        "#",
        "'",
        "\0",
        "﻿",
        " ",
        "\x85",
        "🌸",
    ]
    text_rows = [
        ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(4)]
        for _ in range(2000)
    ]
    customers_df = create_df(
        spark,
        CUSTOMERS,
        [(i, *fields, "0987-06-05") for i, fields in enumerate(text_rows)],
    )

    write_export(spark, {CUSTOMERS.name: customers_df}, str(tmp_path))
    assert collect_sorted_rows(
        read_export(spark, str(tmp_path), CUSTOMERS)
    ) == collect_sorted_rows(customers_df.replace("", None))


def test_export_replaces_and_archives_previous_files(spark, tmp_path):
    first_rows = [(1, 2, 'a "b"', "0", "", None)]
    second_rows = [
        (payment_id, 3, "card", "1.5", "failed", None) for payment_id in (2, 3)
    ]
    for rows, expected in [
        (first_rows, [["1", "2", 'a "b"', "0.00", "", ""]]),
        (
            second_rows,
            [[payment_id, "3", "card", "1.50", "failed", ""] for payment_id in "23"],
        ),
        ([], []),
    ]:
        write_export(
            spark, {PAYMENTS.name: create_df(spark, PAYMENTS, rows)}, str(tmp_path)
        )
        files = [path for path in tmp_path.rglob("*.csv") if path.is_file()]
        contents = [list(csv.reader(path.read_text().splitlines())) for path in files]
        assert all(
            path.parent == tmp_path / "shop_payments.csv" for path in files
        ) and bool(files) == bool(rows)
        assert all(content[0] == list(PAYMENTS.columns) for content in contents)
        assert (
            sorted(record for content in contents for record in content[1:]) == expected
        )
        assert read_export(spark, str(tmp_path), PAYMENTS).count() == len(rows)
    archived_contents = [path.read_text() for path in tmp_path.rglob("*.csv_replaced")]
    assert (
        'payment_id,order_id,method,amount,status,paid_at\n1,2,"a ""b""",0.00,,\n'
        in archived_contents
    )


def test_export_does_not_overwrite_unrelated_file(spark, tmp_path):
    (tmp_path / "shop_payments.csv").write_text("someone else's")
    with pytest.raises(FileExistsError, match="not from an earlier export"):
        write_export(
            spark, {PAYMENTS.name: create_df(spark, PAYMENTS, [])}, str(tmp_path)
        )
    assert (tmp_path / "shop_payments.csv").read_text() == "someone else's"


@pytest.mark.parametrize(
    ("record", "error"),
    [
        ("1,Pan,Home,1,12.0", "unreadable shop_products.stock_qty"),
        ("1,Pan,Home,1", "MALFORMED"),
    ],
)
def test_read_csv_fails_on_malformed_record(spark, tmp_path, record, error):
    (tmp_path / "products.csv").write_text(f"any,header,at,all,here\n{record}\n")
    with pytest.raises(Exception, match=error):
        read_csv(spark, [str(tmp_path)], PRODUCTS).collect()


def test_register_table_does_not_replace_managed_table(spark, tmp_path):
    spark.range(2).write.saveAsTable("someone_elses")
    with pytest.raises(ValueError, match="not an external table"):
        register_table(spark, "someone_elses", spark.range(1).schema, [str(tmp_path)])
    assert spark.table("someone_elses").count() == 2
