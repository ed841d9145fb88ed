"""Write orders, order items and payments as bucketed, sorted tables, in place of database indexes.

All three are bucketed identically on ``order_id``, so they join without a shuffle. Orders are also partitioned by
``order_month`` and sorted by customer; order items are sorted by product. Each bucket is read by a single task, so
items and payments with a skewed ``order_id`` are stored separately, in unbucketed **overflow** tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from tillbook.functions.dates import month_start
from tillbook.functions.money import line_total, money_or_zero
from tillbook.operators.relational import union_all
from tillbook.schemas import ORDER_ITEMS, ORDERS, PAYMENTS, Table
from tillbook.session import run_concurrently
from tillbook.sources import catalog
from tillbook.sources.catalog import DEFAULT_DATABASE, Bucketing
from tillbook.sources.folders import materialize, scratch_scope
from tillbook.sources.store import TableStore, Transaction
from tillbook.sources.tables import scan_tables

# Aim for one bucket per core, within these bounds on order lines per bucket.
_MIN_BUCKET_LINES = 200_000
_MAX_BUCKET_LINES = 20_000_000
# An order's rows go to the overflow table if they exceed this fraction of the average bucket size.
_OVERFLOW_FRACTION = 0.25
_BUCKETS = "buckets"


@dataclass(frozen=True)
class BucketedTables:
    """Read access to the bucketed tables registered in the catalog ``database``."""

    spark: SparkSession
    database: str

    def table(self, table: Table) -> DataFrame:
        return self.spark.table(f"{self.database}.{table.name}")

    def orders_between(self, start_date: date, end_date: date) -> DataFrame:
        """Return the orders in an inclusive date range, using partition pruning on ``order_month``."""
        in_months = col("order_month").between(start_date.replace(day=1), end_date)
        start, end = (
            lit(day).cast("timestamp_ntz")
            for day in (start_date, end_date + timedelta(1))
        )
        return self.table(ORDERS).where(
            in_months & (col("order_date") >= start) & (col("order_date") < end)
        )

    def with_orders(self, table: Table, *order_columns: str) -> DataFrame:
        """Left join order items or payments to orders. ``order_columns`` are null for unmatched rows.

        Neither side is shuffled: bucketed rows use a bucket join, and the few skewed orders are broadcast.
        """
        orders = self.table(ORDERS).select("order_id", *order_columns)
        bucketed, overflow = (
            self.spark.table(f"{self.database}.{name}") for name in _parts(table)
        )
        # Safe to broadcast: there are at most four skewed orders per bucket.
        skewed = orders.join(
            broadcast(overflow.select("order_id").distinct()), "order_id"
        )
        joined = bucketed.join(orders, "order_id", "left"), overflow.join(
            broadcast(skewed), "order_id", "left"
        )
        return union_all(joined)


def store_with_layout(
    spark: SparkSession,
    source: str,
    target: str,
    database: str = DEFAULT_DATABASE,
    buckets: int | None = None,
) -> DataFrame:
    """Write bucketed copies of the three order tables from ``source`` to ``target``, overwriting in one commit.

    The tables are registered in the catalog ``database``; use :func:`register_bucketed_tables` for other catalogs.
    The bucket count defaults to one based on the order line count. Returns the copies' :func:`monthly_control_totals`.
    """
    orders, lines, payments = scan_tables(
        spark, source, (ORDERS, ORDER_ITEMS, PAYMENTS)
    ).values()
    buckets = buckets or _choose_bucket_count(
        lines.count(), spark.sparkContext.defaultParallelism
    )
    with scratch_scope(spark), TableStore(spark, target).transaction() as pending:
        pending.mark(_BUCKETS, buckets)
        run_concurrently(
            spark,
            partial(
                _write_buckets,
                pending,
                ORDERS.name,
                orders.withColumn("order_month", month_start("order_date")),
            ),
            partial(_write_with_overflow, pending, ORDER_ITEMS, lines),
            partial(_write_with_overflow, pending, PAYMENTS, payments),
        )
    return monthly_control_totals(register_bucketed_tables(spark, target, database))


def register_bucketed_tables(
    spark: SparkSession, target: str, database: str = DEFAULT_DATABASE
) -> BucketedTables:
    """Register the current tables under ``target`` in the catalog, with their partitioning and bucketing."""
    store = TableStore(spark, target)
    catalog.ensure_database(spark, database, target)
    for name, bucketing in _bucket_specs(store.progress(_BUCKETS)).items():
        catalog.register_table(
            spark,
            f"{database}.{name}",
            store.schema(name),
            store.folders(name),
            bucketing,
        )
    for table in (ORDER_ITEMS, PAYMENTS):
        _, overflow = _parts(table)
        catalog.register_table(
            spark,
            f"{database}.{overflow}",
            store.schema(overflow),
            store.folders(overflow),
        )
        union_sql = " UNION ALL ".join(
            f"SELECT * FROM {database}.{name}" for name in _parts(table)
        )
        catalog.register_view(spark, f"{database}.{table.name}", union_sql)
    return BucketedTables(spark, database)


def monthly_control_totals(tables: BucketedTables) -> DataFrame:
    """Aggregate orders, order lines and payments by ``order_month``. Orphan rows are grouped under a null month."""
    orders = tables.table(ORDERS).select("order_month", "order_id")
    line_value = line_total().alias("sold")
    lines = tables.with_orders(ORDER_ITEMS, "order_month").select(
        "order_month", "order_item_id", line_value
    )
    payments = tables.with_orders(PAYMENTS, "order_month").select(
        "order_month", "payment_id", "amount"
    )
    combined = orders.unionByName(lines, allowMissingColumns=True).unionByName(
        payments, allowMissingColumns=True
    )
    return combined.groupBy(col("order_month").alias("month")).agg(
        count("order_id").alias("total_orders"),
        count("order_item_id").alias("line_count"),
        money_or_zero(F.sum("sold")).alias("line_value_ngn"),
        count("payment_id").alias("payment_count"),
        money_or_zero(F.sum("amount")).alias("payment_value_ngn"),
    )


def _parts(table: Table) -> tuple[str, str]:
    return f"{table.name}_bucketed", f"{table.name}_overflow"


def _bucket_specs(buckets: int) -> dict[str, Bucketing]:
    return {
        ORDERS.name: Bucketing(
            "order_id", buckets, sort_by="customer_id", partition_by=("order_month",)
        ),
        _parts(ORDER_ITEMS)[0]: Bucketing("order_id", buckets, sort_by="product_id"),
        _parts(PAYMENTS)[0]: Bucketing("order_id", buckets, sort_by="order_id"),
    }


def _choose_bucket_count(line_count: int, num_cores: int) -> int:
    """Return a power of two, so that the bucket counts of tables written by different runs divide evenly."""
    min_buckets = max(
        2,
        min(num_cores, line_count // _MIN_BUCKET_LINES),
        line_count // _MAX_BUCKET_LINES,
    )
    return 1 << (min_buckets - 1).bit_length()


def _write_buckets(pending: Transaction, name: str, rows: DataFrame) -> None:
    bucketing = _bucket_specs(pending.progress(_BUCKETS))[name]
    pending.replace_files(
        name, rows.schema, partial(catalog.write_bucketed, rows, bucketing)
    )


def _write_with_overflow(pending: Transaction, table: Table, rows: DataFrame) -> None:
    bucketed, overflow = _parts(table)
    skew_threshold = _OVERFLOW_FRACTION * rows.count() / pending.progress(_BUCKETS)
    skewed_keys = broadcast(
        materialize(
            rows.groupBy("order_id").count().where(col("count") > skew_threshold)
        )
    )
    _write_buckets(
        pending,
        bucketed,
        rows.join(skewed_keys, "order_id", "left_anti").select(*rows.columns),
    )
    if skewed_keys.isEmpty():
        pending.clear(overflow, rows.schema)
    else:
        skewed_rows = rows.join(skewed_keys, "order_id", "left_semi").select(
            *rows.columns
        )
        pending.replace(
            overflow,
            skewed_rows.sortWithinPartitions(_bucket_specs(1)[bucketed].sort_by),
        )
