"""Test batch job outputs, reports, recovery after interruption and reruns."""

import os
import shutil
from datetime import date

import pytest
from pyspark.sql.functions import col, day, spark_partition_id

from tests.awkward_shop import EDGE_CASE_TABLES, VALID_LOAD
from tests.support import (
    assert_matches_sql,
    make_export_rows,
    create_df,
    write_landing_file,
    make_rate_body,
    collect_sorted_rows,
    write_data_dir,
)
from tillbook.models.marts import daily_revenue
from tillbook.models.orders import order_fact, order_totals
from tillbook.models.plain_sql import CUSTOMER_360_SQL, ENRICHED_LINES_SQL
from tillbook.plans import plain_sql, queries
from tillbook.plans.core_export import load_core_files
from tillbook.plans.core_reload import load_with_quarantine, reload_core_tables
from tillbook.plans.history import extend_history
from tillbook.plans.incremental import refresh_order_marts
from tillbook.plans.layout import register_bucketed_tables, store_with_layout
from tillbook.plans.rate_ingest import ingest_rates
from tillbook.plans.warehouse import (
    BuildFailedError,
    build_warehouse,
    open_warehouse,
    register_views,
)
from tillbook.quality.queries import check_stored_constraints
from tillbook.quality.tables import build_constraint_report
from tillbook.schemas import (
    CORE_TABLES,
    CUSTOMERS,
    EXPORT_RECORDS,
    MARKETING_SPEND,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    RATE_RESPONSES,
    SHEET_RESPONSES,
    table_named,
)
from tillbook.sources.store import TableStore
from tillbook.sources.tables import table_path

ONE_PRODUCT = {"shop_products": ["9,Only,Home,1,1"]}


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


def count_core_rows(spark, target):
    store = TableStore(spark, target)
    return [store.read(table.name).count() for table in CORE_TABLES]


def test_interrupted_reload_preserves_last_committed_load(
    spark, tmp_path, target, stop_at_commit
):
    loads = {
        "2027-01-01": VALID_LOAD,
        "2027-01-02": ONE_PRODUCT,
        "2027-01-03": {"shop_order_items": ["1,1,,1,1"]},
    }
    exports_dir = write_landing_file(
        tmp_path / "exports", EXPORT_RECORDS, make_export_rows(loads)
    )
    stop_at_commit("2.json")
    with pytest.raises(InterruptedError):
        reload_core_tables(spark, exports_dir, target)
    assert count_core_rows(spark, target) == [2, 3, 2, 2, 2]

    log_df = reload_core_tables(spark, exports_dir, target)
    assert count_core_rows(spark, target) == [0, 1, 0, 0, 0]
    assert collect_sorted_rows(
        log_df.groupBy(day("load_date"), "accepted").count()
    ) == [(1, True, 5), (2, True, 5), (3, False, 5)]
    violations_df = TableStore(spark, target).read("load_faults")
    assert collect_sorted_rows(violations_df, "column_name", "fault") == [
        ("order_id", "foreign_key"),
        ("product_id", "not_null"),
    ]


def test_rejected_load_is_revalidated_only_when_changed(
    spark, tmp_path, target, caplog
):
    orphan = {"shop_orders": ["1,1,2026-01-01 00:00:00,paid"]}
    exports_dir = write_landing_file(
        tmp_path / "exports", EXPORT_RECORDS, make_export_rows({"2027-01-02": orphan})
    )
    log_files = reload_core_tables(spark, exports_dir, target).inputFiles()
    assert log_files == reload_core_tables(spark, exports_dir, target).inputFiles()

    parent = {"shop_customers": ["1,Someone,,,,2026-01-01"]}
    write_landing_file(
        tmp_path / "exports",
        EXPORT_RECORDS,
        make_export_rows({"2027-01-02": parent}, first_id=10),
    )
    assert (
        collect_sorted_rows(reload_core_tables(spark, exports_dir, target), "accepted")
        == [(True,)] * 5
    )

    write_landing_file(
        tmp_path / "exports",
        EXPORT_RECORDS,
        make_export_rows({"2027-01-01": ONE_PRODUCT}, first_id=20),
    )
    reload_core_tables(spark, exports_dir, target)
    assert (
        count_core_rows(spark, target) == [1, 0, 1, 0, 0]
        and "load 2027-01-01 landed after" in caplog.text
    )


def test_history_resumes_after_interruption_and_applies_new_loads(
    spark, tmp_path, target, stop_at_commit
):
    def apply_loads(first_id, **loads):
        loads_by_date = {
            f"2027-01-0{name[-1]}": {"shop_products": records}
            for name, records in loads.items()
        }
        extend_history(
            spark,
            write_landing_file(
                tmp_path / "exports",
                EXPORT_RECORDS,
                make_export_rows(loads_by_date, first_id),
            ),
            target,
        )

    stop_at_commit("3.json")
    with pytest.raises(InterruptedError):
        apply_loads(
            1, day1=["1,Pan,Home,5,1", "2,Pot,Home,7,1"], day2=["1,Pan,Home,-5,1"]
        )
    apply_loads(
        10,
        day3=['01,"Pan",Home,5.00,1', "2,Pot,Home,7,1"],
        day4=["1,Pan,Home,6,1", "2,Pot,Home,7,1"],
    )

    history_df = TableStore(spark, target).read("shop_products_history")
    versions_df = history_df.selectExpr(
        "product_id",
        "version_no",
        "price",
        "day(valid_from)",
        "day(valid_to)",
        "end_reason",
    )
    assert collect_sorted_rows(versions_df) == [
        (1, 1, 5, 1, 4, "changed"),
        (1, 2, 6, 4, None, None),
        (2, 1, 7, 1, 2, "deleted"),
        (2, 2, 7, 3, None, None),
    ]


def test_quarantined_records_have_reasons_and_loaded_rows_pass_constraints(
    spark, awkward_shop, target
):
    load_with_quarantine(spark, table_path(awkward_shop, EXPORT_RECORDS), target)
    store = TableStore(spark, target)
    is_invalid_load = col("load_date") == date(2027, 1, 2)

    reasons = dict(
        collect_sorted_rows(
            store.read("quarantine").where(is_invalid_load), "csv_text", "reason"
        )
    )
    assert reasons["2,Changed,same@mail.example,,,2024-02-29"] == "unique: email"
    assert reasons["2,2,2025-01-01 00:00:00,pending"] == "parent set aside: customer_id"
    assert reasons["2,2,1,1,1"] == "parent set aside: order_id"
    assert reasons["2,Pan,Home,-0.005,12.0"] == "range: price; type: stock_qty"

    loaded_tables = {
        table.name: store.read(table.name).where(is_invalid_load)
        for table in CORE_TABLES
    }
    assert [df.count() for df in loaded_tables.values()] == [1] * 5
    assert build_constraint_report(loaded_tables).where("NOT passed").isEmpty()


def test_check_stored_constraints_counts_violations_per_rule(spark, tmp_path):
    # Synthetic customers: a duplicate id and email, a null and an overlong name, and two null emails (not duplicates).
    customers = [
        (1, "A", "a@mail.example"),
        (1, None, "a@mail.example"),
        (2, "x" * 121, None),
        (3, "C", None),
    ]
    tables = {
        CUSTOMERS: [(*customer, None, None, "2026-01-01") for customer in customers],
        PRODUCTS: [(1, "Pan", "Home", -1, 0)],
        ORDERS: [
            (1, 1, "2026-01-01", "lost"),
            (2, 9, "2026-01-01", "paid"),
            (3, 9, "2026-01-01", "paid"),
        ],
    }
    report_df = check_stored_constraints(spark, write_data_dir(tmp_path, tables))
    assert collect_sorted_rows(report_df.where("NOT passed").drop("passed")) == [
        ("shop_customers", "customer_id", "unique", 2),
        ("shop_customers", "email", "unique", 2),
        ("shop_customers", "full_name", "length", 1),
        ("shop_customers", "full_name", "not_null", 1),
        ("shop_orders", "customer_id", "foreign_key", 2),
        ("shop_orders", "status", "accepted_values", 1),
        ("shop_products", "price", "range", 1),
    ]


def test_bulk_load_accepts_valid_export_and_rejects_payment_overflow(
    spark, small_shop, tmp_path, target
):
    accepted_df = queries.core_bulk_load(spark, small_shop, target)
    assert_matches_sql(
        accepted_df,
        small_shop,
        f"SELECT *, true AS accepted FROM ({plain_sql.EXPORT_TOTALS_SQL})",
    )
    initial_counts = count_core_rows(spark, f"{target}/core")

    overflow_tables = {
        CUSTOMERS: [(1, "Someone", None, None, None, "2026-01-01")],
        PRODUCTS: [(1, "Yacht", "Boats", "99999999.99", 2)],
        ORDERS: [(1, 1, "2026-01-01", "paid")],
        ORDER_ITEMS: [(1, 1, 1, 2, 1)],
    }
    rejected_df = queries.core_bulk_load(
        spark, write_data_dir(tmp_path, overflow_tables), target
    )
    assert collect_sorted_rows(rejected_df, "accepted") == [(False,)] * 5
    checks_df = TableStore(spark, f"{target}/core").read("bulk_load_checks")
    assert collect_sorted_rows(
        checks_df.where("NOT passed"), "column_name", "rule"
    ) == [("amount", "type")]
    assert count_core_rows(spark, f"{target}/core") == initial_counts


def test_csv_file_load_matches_export_record_load(spark, tmp_path, target):
    for name, records in VALID_LOAD.items():
        header = ",".join(table_named(name).columns)
        (tmp_path / f"{name}.csv").write_bytes(
            "\r\n".join([header, *records, ""]).encode()
        )
    load_core_files(spark, str(tmp_path), f"{target}/files", crlf=True)
    exports_dir = write_landing_file(
        tmp_path / "exports",
        EXPORT_RECORDS,
        make_export_rows({"2027-01-01": VALID_LOAD}),
    )
    reload_core_tables(spark, exports_dir, f"{target}/records")

    csv_store = TableStore(spark, f"{target}/files")
    export_store = TableStore(spark, f"{target}/records")
    for name in VALID_LOAD:
        assert collect_sorted_rows(csv_store.read(name)) == collect_sorted_rows(
            export_store.read(name)
        )


def test_rate_ingest_keeps_duplicate_responses_but_processes_each_file_once(
    spark, tmp_path, target
):
    landing_dir = write_landing_file(
        tmp_path / "rates",
        RATE_RESPONSES,
        [(1, "USD", "2026-12-01", make_rate_body(1))] * 2,
    )
    assert collect_sorted_rows(
        ingest_rates(spark, landing_dir, target), "id", "is_new"
    ) == [(1, True), (2, True)]
    assert collect_sorted_rows(
        ingest_rates(spark, landing_dir, target), "id", "is_new"
    ) == [(1, False), (2, False)]

    write_landing_file(
        tmp_path / "rates",
        RATE_RESPONSES,
        [(1, "USD", "2026-12-01", make_rate_body(1)), (2, "USD", "2026-12-02", "")],
    )
    assert collect_sorted_rows(
        ingest_rates(spark, landing_dir, target).where("is_new"), "id"
    ) == [(3,)]
    assert collect_sorted_rows(
        TableStore(spark, target).read("rate_rejects"), "response_id"
    ) == [(2,)]
    assert collect_sorted_rows(
        ingest_rates(spark, landing_dir, target, quote="EUR").where("is_new"), "id"
    ) == [(4,), (5,), (6,)]


def test_warehouse_build_publishes_to_catalog_and_skips_dependents_on_test_failure(
    spark, awkward_shop, tmp_path, target
):
    build_warehouse(spark, awkward_shop, target, database="built")
    assert_matches_sql(
        spark.table("built.int_order_items_enriched"), awkward_shop, ENRICHED_LINES_SQL
    )

    duplicate_order_dir = write_data_dir(
        tmp_path, {ORDERS: EDGE_CASE_TABLES[ORDERS][:1] * 2}
    )
    with pytest.raises(BuildFailedError) as exc_info:
        build_warehouse(spark, duplicate_order_dir, target, database="built")
    assert exc_info.value.failed == {"stg_orders": 2}
    assert (
        exc_info.value.held_back[0] == "fct_orders"
        and len(exc_info.value.held_back) == 5
    )
    assert spark.table("built.mart_product_performance").isEmpty()
    assert spark.table("built.stg_orders").count() == len(EDGE_CASE_TABLES[ORDERS])
    assert_matches_sql(
        spark.table("built.mart_customer_360"), awkward_shop, CUSTOMER_360_SQL
    )


def test_models_persist_across_sessions_and_temporary_builds(
    spark, awkward_shop, small_shop, target
):
    row_counts = dict(
        collect_sorted_rows(
            queries.warehouse_build(spark, awkward_shop, target), "model", "row_count"
        )
    )
    queries.warehouse_build(spark, small_shop)
    new_session = spark.newSession()
    assert (
        len(row_counts) == 16
        and {name: new_session.table(f"shop.{name}").count() for name in row_counts}
        == row_counts
    )
    views = {
        name
        for name in row_counts
        if new_session.catalog.getTable(f"shop.{name}").tableType == "VIEW"
    }
    assert views == {name for name in row_counts if name.startswith(("stg_", "int_"))}

    open_warehouse(new_session, target, "reopened")
    assert {
        name: new_session.table(f"reopened.{name}").count() for name in row_counts
    } == row_counts


def test_every_model_can_be_queried_as_a_view(spark, awkward_shop):
    register_views(spark, awkward_shop)
    assert_matches_sql(
        spark.sql("SELECT * FROM mart_customer_360"), awkward_shop, CUSTOMER_360_SQL
    )


def test_restarted_daily_refresh_matches_uninterrupted_run(
    spark, awkward_shop, target, stop_at_commit
):
    for stage in ("core", "models"):
        stop_at_commit(f"/{stage}/")
        with pytest.raises(InterruptedError):
            queries.daily_refresh(spark, awkward_shop, target)
    report_df = queries.daily_refresh(spark, awkward_shop, target)
    assert_matches_sql(report_df, awkward_shop, plain_sql.REFRESHED_BUILD_REPORT_SQL)
    assert_matches_sql(
        TableStore(spark, f"{target}/core").read("load_log"),
        awkward_shop,
        plain_sql.RELOAD_LOG_SQL,
    )
    for name, row_count in collect_sorted_rows(
        report_df.where("model LIKE 'stg%'"), "model", "row_count"
    ):
        assert spark.table(f"shop.{name}").count() == row_count


def test_daily_refresh_publishes_empty_models_for_empty_input(spark, empty_shop):
    assert (
        collect_sorted_rows(
            queries.daily_refresh(spark, empty_shop), "row_count", "value_ngn"
        )
        == [(0, None)] * 16
    )


def test_incremental_refresh_matches_full_build_and_skips_unchanged_partitions(
    spark, target, stop_at_commit
):
    orders = [
        (1, 1, "2026-01-05", "paid"),
        (2, 2, "2026-02-05", "paid"),
        (3, 1, "2026-01-05", "paid"),
    ]
    # The third line item arrives before its order; the fourth is late-arriving.
    items = [(1, 1, 1, 1, 10), (2, 2, 1, 1, 20), (3, 3, 1, 1, 30), (4, 1, 1, 2, 5)]

    def run_and_compare(order_count, item_count):
        input_dfs = create_df(spark, ORDERS, orders[:order_count]), create_df(
            spark, ORDER_ITEMS, items[:item_count]
        )
        fact_df = order_fact(input_dfs[0], order_totals(input_dfs[1]))
        assert collect_sorted_rows(
            refresh_order_marts(*input_dfs, target)
        ) == collect_sorted_rows(daily_revenue(fact_df))
        assert collect_sorted_rows(
            TableStore(spark, target).read("fct_orders")
        ) == collect_sorted_rows(fact_df)
        return TableStore(spark, target).folders("fct_orders", ["202602"])

    run_and_compare(0, 0)
    february_dirs = run_and_compare(2, 3)
    stop_at_commit()
    with pytest.raises(InterruptedError):
        run_and_compare(3, 3)
    assert (
        run_and_compare(3, 3)
        == run_and_compare(3, 4)
        == run_and_compare(3, 4)
        == february_dirs
        != []
    )


def test_reregistered_bucketed_tables_prune_partitions_and_join_without_shuffle(
    spark, awkward_shop, small_shop, target, configure, capsys
):
    for data_dir in (awkward_shop, small_shop):
        store_with_layout(spark, data_dir, target, database="laid_out", buckets=4)
    bucketed_tables = register_bucketed_tables(spark, target, "never_named_before")
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    march_orders_df = bucketed_tables.orders_between(
        date(2026, 3, 10), date(2026, 3, 31)
    )
    march_orders_df.join(bucketed_tables.table(ORDER_ITEMS), "order_id").explain()

    plan = capsys.readouterr().out
    assert "Exchange" not in plan
    assert "PartitionFilters: [isnotnull(order_month" in plan
    expected_sql = (
        "FROM shop_orders WHERE order_date::DATE BETWEEN '2026-03-10' AND '2026-03-31'"
    )
    assert_matches_sql(march_orders_df.drop("order_month"), small_shop, expected_sql)


def test_skewed_order_is_spread_across_partitions(spark, tmp_path, target, configure):
    data_dir = write_data_dir(
        tmp_path / "shop",
        {ORDERS: [(order_id, 1, "2026-01-01", "paid") for order_id in range(1000)]},
    )
    item_exprs = (
        "id AS order_item_id",
        "if(id % 3 = 0, 0, id % 1000) AS order_id",
        "id AS product_id",
        "1 AS quantity",
    )
    spark.range(0, 30_000, 1, 8).selectExpr(
        *item_exprs, "1::decimal(10,2) AS unit_price"
    ).write.parquet(table_path(data_dir, ORDER_ITEMS), mode="overwrite")
    totals_df = store_with_layout(spark, data_dir, target, database="giant", buckets=8)
    assert_matches_sql(totals_df, data_dir, plain_sql.MONTHLY_CONTROL_TOTALS_SQL)

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined_df = register_bucketed_tables(spark, target, "giant").with_orders(
        ORDER_ITEMS, "status"
    )
    assert (
        max(
            size
            for _, size in collect_sorted_rows(
                joined_df.groupBy(spark_partition_id()).count()
            )
        )
        < 4000
    )
