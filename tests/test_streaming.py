"""Tests for the streaming jobs: late and out-of-order data, and recovery from failures before or after a commit."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    write_landing_file,
    make_rate_body,
    collect_sorted_rows,
    make_sheet_body,
    write_data_dir,
)
from tillbook.schemas import (
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RATE_RESPONSES,
    SHEET_RESPONSES,
)
from tillbook.sources.store import TableStore
from tillbook.streaming import jobs

STATIC_TABLES = {
    ORDER_ITEMS: [(order_id, order_id, 1, 2, order_id) for order_id in (1, 2, 3, 99)],
    PRODUCTS: [
        (1, "Kettle", "Home", 1, 1),
        (2, "Pan", "Home", 1, 1),
        (3, "Unsold", "Quiet", 1, 1),
    ],
}


@pytest.fixture
def folders(tmp_path):
    """Return the landing, static table and target directories for a job."""
    return (
        tmp_path / "landing",
        write_data_dir(tmp_path / "static", STATIC_TABLES),
        str(tmp_path / "target"),
    )


@pytest.fixture(
    params=[False, True], ids=["stopped before commit", "stopped after commit"]
)
def run_with_a_stop(request, stop_at_commit):
    """Return a helper that fails a job in its first micro-batch, then restarts it so Spark replays that batch."""

    def run(start_query):
        stop_at_commit(committed=request.param)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def test_late_older_response_does_not_overwrite_newer_response(
    spark, folders, run_with_a_stop
):
    landing_dir, _, target_dir = folders

    def make_response(response_id, received_at, *days):
        return (
            response_id,
            "log",
            received_at,
            make_sheet_body(
                *(["A", "Name", "Search", day, str(response_id)] for day in days)
            ),
        )

    write_landing_file(
        landing_dir,
        SHEET_RESPONSES,
        [make_response(1, "2026-12-10", "2020-01-01", "2026-01-01")],
    )
    jobs.stream_sheets(spark, str(landing_dir), target_dir).awaitTermination()
    late_response = make_response(2, "2026-12-01", "2026-01-01", "2026-01-02", "bad")
    correction = make_response(3, "2026-12-11", "2020-01-01")
    write_landing_file(landing_dir, SHEET_RESPONSES, [late_response, correction])
    run_with_a_stop(lambda: jobs.stream_sheets(spark, str(landing_dir), target_dir))

    store = TableStore(spark, target_dir)
    spend = collect_sorted_rows(
        store.read("marketing_spend"), "spend_date", "amount_ngn"
    )
    assert spend == [
        (date(2020, 1, 1), 3),
        (date(2026, 1, 1), 1),
        (date(2026, 1, 2), 2),
    ]
    assert collect_sorted_rows(
        store.read("sheet_rejects"), "response_id", "row_no"
    ) == [(2, 3)]


def test_rate_responses_are_appended_exactly_once(spark, folders, run_with_a_stop):
    landing_dir, _, target_dir = folders
    duplicate = (1, "USD", "2026-12-02", make_rate_body(1))
    write_landing_file(landing_dir, RATE_RESPONSES, [duplicate])
    jobs.stream_rates(spark, str(landing_dir), target_dir).awaitTermination()
    write_landing_file(
        landing_dir,
        RATE_RESPONSES,
        [
            duplicate,
            (2, "USD", "2026-12-01", make_rate_body(2)),
            (3, "USD", "2026-12-03", None),
        ],
    )
    run_with_a_stop(lambda: jobs.stream_rates(spark, str(landing_dir), target_dir))

    store = TableStore(spark, target_dir)
    assert collect_sorted_rows(store.read("exchange_rates"), "id", "rate") == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]
    assert collect_sorted_rows(store.read("rate_rejects"), "response_id") == [(3,)]


def test_late_orders_update_daily_revenue_without_double_counting_customers(
    spark, folders, run_with_a_stop
):
    landing_dir, static_dir, target_dir = folders
    write_landing_file(
        landing_dir,
        ORDERS,
        [(1, 7, "2020-01-01 09:00", "paid"), (2, 7, "2026-12-31 23:59", "paid")],
    )
    jobs.stream_revenue(
        spark, str(landing_dir), static_dir, target_dir
    ).awaitTermination()
    write_landing_file(
        landing_dir,
        ORDERS,
        [(3, 7, "2020-01-01 17:00", "cancelled"), (4, 8, "2020-01-01 18:00", "paid")],
    )
    run_with_a_stop(
        lambda: jobs.stream_revenue(spark, str(landing_dir), static_dir, target_dir)
    )

    daily_rows = collect_sorted_rows(
        TableStore(spark, target_dir).read("daily_revenue")
    )
    assert daily_rows == [
        (date(2020, 1, 1), 3, 2, 8, 4),
        (date(2026, 12, 31), 1, 1, 4, 2),
    ]


def test_running_stream_processes_new_files_and_preserves_session_config(
    spark, folders
):
    landing_dir, static_dir, target_dir = folders
    landing_dir.mkdir()
    original_conf = spark.conf.getAll
    query = jobs.stream_revenue(
        spark,
        str(landing_dir),
        static_dir,
        target_dir,
        interval="100 milliseconds",
        state_partitions=2,
    )
    try:
        assert spark.conf.getAll == original_conf
        for order_id in (1, 2):
            write_landing_file(
                landing_dir, ORDERS, [(order_id, 7, "2026-01-01", "paid")]
            )
            query.processAllAvailable()
            daily_df = TableStore(spark, target_dir).read("daily_revenue")
            assert collect_sorted_rows(
                daily_df, "total_orders", "unique_customers"
            ) == [(order_id, 1)]
    finally:
        query.stop()


def test_product_performance_counts_distinct_orders_across_batches(
    spark, folders, run_with_a_stop
):
    landing_dir, static_dir, target_dir = folders
    write_landing_file(landing_dir, ORDER_ITEMS, [(1, 1, 1, 1, 10), (2, 1, 2, 1, 5)])
    jobs.stream_products(
        spark, str(landing_dir), static_dir, target_dir
    ).awaitTermination()
    write_landing_file(
        landing_dir,
        ORDER_ITEMS,
        [(3, 1, 1, 2, 10), (4, 2, 1, 1, 10), (5, 2, 404, 1, 10)],
    )
    run_with_a_stop(
        lambda: jobs.stream_products(spark, str(landing_dir), static_dir, target_dir)
    )

    performance = collect_sorted_rows(
        TableStore(spark, target_dir).read("product_performance")
    )
    assert performance == [
        (1, "Home", 4, 2, 40),
        (2, "Home", 1, 1, 5),
        (3, "Quiet", 0, 0, 0),
    ]


def test_segments_update_with_new_orders_and_as_of_date(
    spark, folders, run_with_a_stop
):
    landing_dir, static_dir, target_dir = folders

    def start_query(as_of=date(2026, 1, 31)):
        return jobs.stream_segments(
            spark, str(landing_dir), static_dir, target_dir, as_of
        )

    def read_segments():
        return collect_sorted_rows(
            TableStore(spark, target_dir).read("customer_segments")
        )

    write_landing_file(
        landing_dir,
        ORDERS,
        [(1, 7, "2026-01-10", "paid"), (2, 2**40, "2026-01-10", "paid")],
    )
    start_query().awaitTermination()
    write_landing_file(landing_dir, ORDERS, [(3, 7, "2020-01-01", "paid")])
    run_with_a_stop(start_query)
    assert read_segments()[0] == (
        7,
        2,
        8,
        datetime(2020, 1, 1),
        datetime(2026, 1, 10),
        "Repeat Customer",
    )

    write_landing_file(landing_dir, ORDERS, [(4, 1_000_000, "2026-12-01", "paid")])
    start_query(date(2026, 12, 31)).awaitTermination()
    assert [row[-1] for row in read_segments()] == ["other", "Needs Attention", "other"]


@pytest.mark.parametrize("job", ["products", "segments", "payments"])
def test_batch_with_sparse_keys_writes_only_changed_rows(spark, tmp_path, job):
    ids = range(0, 5000 * 2**20, 2**20)
    static_dir = write_data_dir(
        tmp_path / "static", {PRODUCTS: [(key, "Pan", "Home", 1, 1) for key in ids]}
    )
    target_dir = str(tmp_path / "target")

    def run_batch_and_count_rows(keys, batch_id):
        items_dir = write_landing_file(
            tmp_path / "lines",
            ORDER_ITEMS,
            [(key + batch_id, batch_id, key, 1, 1) for key in keys],
        )
        order_rows = [(key + batch_id, key, "2026-01-01", "paid") for key in keys]
        orders_dir = write_landing_file(
            tmp_path / "orders",
            ORDERS,
            [] if job == "payments" and batch_id else order_rows,
        )
        payment_rows = [
            (key, key, "card", 1, "successful", "2026-01-01")
            for key in keys
            if batch_id
        ]
        job_launchers = {
            "products": lambda: jobs.stream_products(
                spark, items_dir, static_dir, target_dir
            ),
            "segments": lambda: jobs.stream_segments(
                spark, orders_dir, static_dir, target_dir, date(2026, 1, 2 + batch_id)
            ),
            "payments": lambda: jobs.stream_payments(
                spark,
                orders_dir,
                write_landing_file(tmp_path / "paid", PAYMENTS, payment_rows),
                target_dir,
            ),
        }
        job_launchers[job]().awaitTermination()
        return sum(
            pq.read_metadata(file).num_rows
            for file in Path(target_dir).rglob("*.parquet")
        )

    assert run_batch_and_count_rows(ids, 0) == 5000
    assert run_batch_and_count_rows(ids[::250], 1) == 5020


def test_payments_match_whether_they_arrive_before_or_after_their_order(
    spark, folders, run_with_a_stop
):
    landing_dir, _, target_dir = folders

    def write_batch(order_ids, payments):
        write_landing_file(
            landing_dir / "orders",
            ORDERS,
            [(order_id, 1, "2026-01-01 10:00", "paid") for order_id in order_ids],
        )
        payment_rows = [
            (0, order_id, "card", 5, status, time and f"2026-01-01 {time}")
            for order_id, status, time in payments
        ]
        write_landing_file(landing_dir / "payments", PAYMENTS, payment_rows)

    def start_query():
        return jobs.stream_payments(
            spark,
            str(landing_dir / "orders"),
            str(landing_dir / "payments"),
            target_dir,
        )

    write_batch(
        [1, 3],
        [
            (1, "successful", "12:00"),
            (2, "successful", "10:00"),
            (404, "successful", "10:30"),
        ],
    )
    start_query().awaitTermination()
    ineligible_payments = [
        (3, "successful", "12:00:01"),
        (3, "successful", "09:59"),
        (3, "successful", None),
        (3, "failed", "10:30"),
    ]
    write_batch([2], [(1, "successful", "11:00"), *ineligible_payments])
    run_with_a_stop(start_query)

    store = TableStore(spark, target_dir)
    assert collect_sorted_rows(store.read("order_payments").drop("order_date")) == [
        (1, 2, 10, datetime(2026, 1, 1, 11), False),
        (2, 1, 5, datetime(2026, 1, 1, 10), False),
        (3, 0, 0, None, True),
    ]
    assert collect_sorted_rows(store.read("waiting_payments"), "order_id") == [(404,)]


@pytest.fixture
def match_delivery(spark, tmp_path):
    """Return a helper that writes a batch of landing files, runs payment matching and returns the target store.

    The helper takes orders as (id, time) tuples and successful payments as (order id, amount, time) tuples.
    """

    def run_batch(orders, payments):
        order_rows = [
            (order_id, 1, time and f"2026-01-01 {time}", "paid")
            for order_id, time in orders
        ]
        payment_rows = [
            (0, order_id, "card", amount, "successful", f"2026-01-01 {time}")
            for order_id, amount, time in payments
        ]
        landing_dirs = write_landing_file(
            tmp_path / "orders", ORDERS, order_rows
        ), write_landing_file(tmp_path / "payments", PAYMENTS, payment_rows)
        jobs.stream_payments(
            spark, *landing_dirs, str(tmp_path / "target")
        ).awaitTermination()
        return TableStore(spark, str(tmp_path / "target"))

    return run_batch


def test_payment_matching_has_bounded_read_amplification(
    match_delivery, configure, work_of
):
    def run_batch(order_ids, paid_order_ids):
        match_delivery(
            [(order_id, "10:00") for order_id in order_ids],
            [(order_id, 5, "10:30") for order_id in paid_order_ids],
        )

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        work_of(lambda: run_batch(range(1000), range(1000, 2000)))["read"] <= 3 * 2000
    )
    assert (
        work_of(lambda: run_batch(range(1000, 1050), range(50)))["read"]
        <= 2000 + 7 * 100
    )


def test_payment_matching_handles_nulls_duplicate_ids_and_empty_batches(match_delivery):
    match_delivery([], [])
    orders = [(1, "10:00"), (1, "10:00"), (2, None), (3, "10:00"), (None, "10:00")]
    early_payments = [(4, 5, "10:30"), (5, 5, "09:00"), (404, 5, "10:30")]
    match_delivery(
        orders,
        [
            (1, 5, "10:30"),
            (2, 5, "10:30"),
            (3, None, "10:30"),
            (None, 5, "10:30"),
            *early_payments,
        ],
    )
    match_delivery(
        [(4, "10:00"), (4, "10:00"), (5, "10:00")], [(4, 5, "10:30"), (404, 7, "10:30")]
    )
    store = match_delivery([], [])
    paid_at = datetime(2026, 1, 1, 10, 30)

    # Order IDs are expected to be unique. If an ID is duplicated, its payments are counted once per order row.
    assert collect_sorted_rows(store.read("order_payments").drop("order_date")) == [
        (None, 0, 0, None, True),
        (1, 2, 10, paid_at, False),
        (2, 0, 0, None, True),
        (3, 1, 0, paid_at, False),
        (4, 4, 20, paid_at, False),
        (5, 0, 0, None, True),
    ]
    assert collect_sorted_rows(store.read("waiting_payments")) == [
        (None, paid_at, 1, 5),
        (404, paid_at, 2, 12),
    ]
