"""Append the rate provider's responses to the stored rate history."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillbook.ingest.rates import (
    HOME_CURRENCY,
    validate_responses,
    build_rate_history_rows,
)
from tillbook.plans.landing import claim_new_files
from tillbook.schemas import EXCHANGE_RATES, RATE_RESPONSES
from tillbook.session import run_concurrently
from tillbook.sources.folders import materialize, scratch_scope
from tillbook.sources.store import TableStore, Transaction
from tillbook.sources.tables import read_landed, read_verified

log = logging.getLogger(__name__)

RATE_REJECTS = "rate_rejects"

_LAST_RATE_ID = "last_rate_id"


def ingest_rates(
    spark: SparkSession,
    landing: str,
    target: str,
    quote: str = HOME_CURRENCY,
    initial: str | None = None,
) -> DataFrame:
    """Append one observation per valid response in ``landing`` to the rate history in ``target``.

    Responses are not deduplicated, but each landed file is processed only once per quote currency, so
    the job is safe to rerun as new files arrive. Invalid responses are written to ``rate_rejects``. The
    history is created if missing, seeded from the Parquet table at ``initial`` if given. Returns the
    history, with ``is_new`` flagging the rows added by this run.
    """
    store = TableStore(spark, target)
    with scratch_scope(spark), store.transaction() as txn:
        if initial and EXCHANGE_RATES.name not in txn:
            _append_history(txn, read_verified(spark, EXCHANGE_RATES, initial))
        last_stored_id = txn.progress(_LAST_RATE_ID, 0)
        responses = claim_new_files(
            txn, read_landed(spark, landing, RATE_RESPONSES), landing, f"{quote} rates"
        )
        append_rates(txn, materialize(validate_responses(responses, quote)), quote)
    return store.read(EXCHANGE_RATES.name).withColumn(
        "is_new", col("id") > last_stored_id
    )


def append_rates(txn: Transaction, validated: DataFrame, quote: str) -> None:
    """Append accepted responses to the history with sequential ids, and rejected ones to ``rate_rejects``."""

    def append_accepted() -> None:
        _append_history(
            txn,
            build_rate_history_rows(validated, txn.progress(_LAST_RATE_ID, 0), quote),
        )

    def append_rejected() -> None:
        rejects = validated.where("NOT accepted").select(
            "response_id",
            "base_currency",
            lit(quote).alias("quote_currency"),
            "received_at",
            "reject_reason",
        )
        if reject_count := txn.append(RATE_REJECTS, rejects).count():
            log.warning(
                "%d rate responses were unusable; see %s in %s",
                reject_count,
                RATE_REJECTS,
                txn.root,
            )

    run_concurrently(txn.spark, append_accepted, append_rejected)


def _append_history(txn: Transaction, df: DataFrame) -> None:
    """Append rows and update the id high-water mark, so the next run does not have to scan the history for it."""
    (max_id,) = txn.append(EXCHANGE_RATES.name, df).agg(F.max("id")).first()
    txn.mark(_LAST_RATE_ID, max(max_id or 0, txn.progress(_LAST_RATE_ID, 0)))
