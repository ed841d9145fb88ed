"""Streaming file source for landing folders, and an exactly-once ``foreachBatch`` sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.schemas import Table
from tillbook.session import overridden
from tillbook.sources.folders import materialize, scratch_scope
from tillbook.sources.store import TableStore, Transaction
from tillbook.sources.tables import landing_options

_LAST_BATCH = "last_batch"

# State store defaults, used unless already set on the session. State is never evicted, so keep it
# on disk in RocksDB and upload only the changelog after each batch.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking row counts for progress metrics would cost a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_landing(
    spark: SparkSession, folder: str, table: Table, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read the files that land in ``folder`` as a stream, using the table's declared schema."""
    return spark.readStream.load(
        folder,
        schema=table.ddl,
        maxFilesPerTrigger=max_files_per_trigger,
        **landing_options(folder),
    )


def start_update_stream(
    stream: DataFrame,
    target: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch to update the tables in ``target``.

    The query stops after processing all available data, unless given a trigger ``interval`` such as
    ``"1 minute"``. Spark may replay the last batch on restart, so the batch ID is committed with the
    batch's changes and replays are skipped. The checkpoint is stored under ``target`` so that it cannot
    be paired with the wrong tables.

    The number of ``state_partitions`` is fixed on the first run and defaults to the session's shuffle
    partition count. Every batch processes all state partitions, so a few per core is usually better.
    """
    spark = stream.sparkSession
    store = TableStore(spark, target)

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            # Materializing runs stateful operators exactly once, which is required even for a replay, and
            # moves the rows to the caller's session, where adaptive query execution is enabled.
            materialized_df = materialize(batch_df, reader=spark)
            if batch_id > store.progress(_LAST_BATCH, -1):
                with store.transaction() as txn:
                    process_batch(txn, materialized_df)
                    txn.mark(_LAST_BATCH, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch_once)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    settings = {
        key: value
        for key, value in _STATE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    # The query copies the session config when it starts, so a temporary override is enough.
    with overridden(spark, settings):
        return writer.start(checkpointLocation=f"{target}/_checkpoint")
