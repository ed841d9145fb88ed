"""Build, test and publish the 16 models."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, shiftright
from pyspark.sql.types import StructType

from tillbook.functions.money import MONEY_TYPE
from tillbook.models import marts, orders
from tillbook.models.staging import STAGED_SPEND_COLUMNS
from tillbook.operators.relational import union_all
from tillbook.quality.reconciliation import value_column
from tillbook.schemas import (
    CUSTOMERS,
    EXCHANGE_RATES,
    MARKETING_SPEND,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RAW_TABLES,
    Table,
    table_named,
)
from tillbook.session import concurrently, run_concurrently
from tillbook.sources.catalog import (
    DEFAULT_DATABASE,
    ensure_database,
    register_table,
    register_view,
)
from tillbook.sources.folders import qualify_path, materialize, scratch_scope
from tillbook.sources.store import TableStore, Transaction
from tillbook.sources.tables import read_verified, scan_tables, table_locations

BUILD_REPORT = "build_report"

# Metadata key that maps each published view to the locations of the raw tables it reads.
_VIEWS = "views"


@dataclass(frozen=True)
class Model:
    """A model definition: its name, primary key, and how it is built from ``inputs``.

    A view is a SQL template with a placeholder per input. A mart is built by a function and materialized as a table.
    """

    name: str
    key: tuple[str, ...]
    build: str | Callable[..., DataFrame]
    inputs: tuple[str, ...]

    @property
    def is_mart(self) -> bool:
        return callable(self.build)

    def is_ready(self, available: Mapping[str, DataFrame]) -> bool:
        return all(name in available for name in self.inputs)

    def rows(self, available: Mapping[str, DataFrame]) -> DataFrame:
        inputs = {name: available[name] for name in self.inputs}
        if self.is_mart:
            return self.build(*inputs.values())
        return available[self.inputs[0]].sparkSession.sql(self.build, **inputs)


class BuildFailedError(RuntimeError):
    """Raised when models fail their primary key test. They and their downstream models are not published."""

    def __init__(self, failed: Mapping[str, int], skipped: list[str]):
        failures = ", ".join(
            f"{name} ({row_count} rows)" for name, row_count in failed.items()
        )
        super().__init__(
            f"null or repeated keys in {failures}; held back: {', '.join(skipped) or 'nothing'}"
        )
        self.failed = dict(failed)
        self.held_back = skipped


def model_layers(as_of: date | None = None) -> list[list[Model]]:
    """Return all models as layers in dependency order. Models in the same layer are written concurrently."""

    def define_staging(name: str, table: Table, columns: Sequence[str] = ()) -> Model:
        query = f"SELECT {', '.join(columns or table.columns)} FROM {{{table.name}}}"
        return Model(name, table.key, query, (table.name,))

    def define_mart(
        name: str, key: tuple[str, ...], build: Callable[..., DataFrame], *inputs: str
    ) -> Model:
        return Model(name, key, build, inputs)

    campaign_key = ("campaign_id", "campaign_name", "channel")
    return [
        [
            define_staging("stg_customers", CUSTOMERS),
            define_staging("stg_products", PRODUCTS),
            define_staging("stg_orders", ORDERS),
            define_staging("stg_order_items", ORDER_ITEMS),
            define_staging("stg_payments", PAYMENTS),
            define_staging("stg_exchange_rate", EXCHANGE_RATES),
            define_staging(
                "stg_marketing_spend", MARKETING_SPEND, STAGED_SPEND_COLUMNS
            ),
            Model(
                "int_order_items_enriched",
                ORDER_ITEMS.key,
                orders.ENRICHED_LINES_TEMPLATE,
                ("stg_order_items", "stg_products"),
            ),
            Model(
                "int_order_totals",
                ORDERS.key,
                orders.ORDER_TOTALS_TEMPLATE,
                ("stg_order_items",),
            ),
        ],
        [
            define_mart(
                "fct_orders",
                ORDERS.key,
                orders.order_fact,
                "stg_orders",
                "int_order_totals",
            ),
            define_mart(
                "mart_product_performance",
                PRODUCTS.key,
                marts.product_performance,
                "stg_products",
                "stg_order_items",
            ),
            define_mart(
                "mart_marketing_performance",
                campaign_key,
                marts.marketing_performance,
                "stg_marketing_spend",
            ),
        ],
        [
            define_mart(
                "mart_customer_360",
                CUSTOMERS.key,
                marts.customer_360,
                "stg_customers",
                "fct_orders",
            ),
            define_mart(
                "mart_daily_revenue", ("order_date",), marts.daily_revenue, "fct_orders"
            ),
            define_mart(
                "mart_monthly_revenue_growth",
                ("month",),
                marts.monthly_revenue_growth,
                "fct_orders",
            ),
            define_mart(
                "mart_rfm_customer_segmentation",
                CUSTOMERS.key,
                partial(marts.rfm_segments, as_of=as_of),
                "fct_orders",
            ),
        ],
    ]


def mart_names() -> list[str]:
    """Return the names of the seven models that are materialized as tables."""
    return [model.name for layer in model_layers() for model in layer if model.is_mart]


def audit_model(model: Model, df: DataFrame, quick: bool = False) -> DataFrame:
    """Return one row with a model's ``row_count``, count of rows with a null or duplicate key, and monetary total.

    A ``quick`` audit only shows whether ``key_failures`` is 0. It packs each range of 64 consecutive ids into a
    bitmap, so it shuffles a fraction of the rows; a null or duplicate id results in fewer set bits than rows.
    """
    if quick and [dict(df.dtypes)[column] for column in model.key] == ["bigint"]:
        (key,) = model.key
        group_keys = [shiftright(key, 6)]
        failures = (
            f"count(*) - zeroifnull(bit_count(bit_or(shiftleft(1L, int({key} & 63)))))"
        )
    else:
        has_null_key = " OR ".join(f"{column} IS NULL" for column in model.key)
        group_keys = model.key
        failures = f"if(count(*) > 1 OR {has_null_key}, count(*), 0)"
    total = f"sum({value_column(df)})" if value_column(df) else "NULL"
    agg_exprs = [
        "count(*) AS row_count",
        f"{failures} AS key_failures",
        f"CAST({total} AS {MONEY_TYPE}) AS value_ngn",
    ]
    group_totals = df.groupBy(*group_keys).agg(*map(expr, agg_exprs))
    return group_totals.selectExpr(
        f"'{model.name}' AS model",
        "zeroifnull(sum(row_count)) AS row_count",
        "zeroifnull(sum(key_failures)) AS key_failures",
        "sum(value_ngn) AS value_ngn",
    )


@dataclass
class _BuildState:
    """State of a running build. ``sound`` holds the raw tables and the built models not invalidated so far."""

    pending: Transaction
    sound: dict[str, DataFrame]
    failed: dict[str, int] = field(default_factory=dict)
    audits: list[DataFrame] = field(default_factory=list)

    def run(self, layers: list[list[Model]]) -> None:
        """Write each layer while testing the previous one, rolling back failed models and their downstream models."""
        spark, untested = self.pending.spark, []
        for layer in [*layers, []]:
            built = []
            for model in layer:
                if model.is_ready(self.sound):
                    self.sound[model.name] = model.rows(self.sound)
                    built.append(model)
            run_concurrently(
                spark,
                partial(concurrently, spark, self._write, built),
                partial(self._test, untested),
            )
            for model in untested + built:
                if model.name in self.failed or not model.is_ready(self.sound):
                    del self.sound[model.name]
                    self.pending.restore(model.name)
            untested = [model for model in built if model.name in self.sound]

    def _write(self, model: Model) -> None:
        if model.is_mart:
            self.sound[model.name] = self.pending.replace(
                model.name, self.sound[model.name]
            )
        elif model.name == "int_order_totals":
            # This is the only view that aggregates; materialize it so its audit and fct_orders reuse the result.
            self.sound[model.name] = materialize(self.sound[model.name])

    def _test(self, models: list[Model]) -> None:
        """Audit the models in one job. Exact failure counts are computed only if the quick audit finds failures."""
        if not models:
            return
        for quick in (True, False):
            audit = materialize(
                union_all(
                    audit_model(model, self.sound[model.name], quick)
                    for model in models
                )
            )
            failures = (
                audit.where("key_failures > 0")
                .select("model", "key_failures")
                .collect()
            )
            if not failures:
                break
        self.audits.append(audit)
        self.failed.update(failures)


def build_warehouse(
    spark: SparkSession,
    source: str,
    target: str,
    as_of: date | None = None,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Build, test and publish all models from the raw tables in the data directory ``source``.

    See :func:`publish_models`.
    """
    return publish_models(
        spark, dict.fromkeys(RAW_TABLES, source), target, as_of, database
    )


def publish_models(
    spark: SparkSession,
    sources: Mapping[Table, str],
    target: str,
    as_of: date | None,
    database: str,
) -> DataFrame:
    """Build and publish the models from the seven raw tables. ``sources`` maps each table to its data directory.

    The marts are written under ``target``, overwriting the previous build in one commit. They are registered in the
    catalog ``database``, along with the staging and intermediate models, which are views over the raw tables.
    If a model fails its primary key test, it and its downstream models keep their previous version,
    the remaining models are published, and :class:`BuildFailedError` is raised.
    Returns each model's audit row.
    """
    store = TableStore(spark, target)
    layers = model_layers(as_of)
    models = [model for layer in layers for model in layer]
    locations = {
        table.name: [
            qualify_path(spark, location)
            for location in table_locations(spark, data_dir, table)
        ]
        for table, data_dir in sources.items()
    }
    raw_dfs = concurrently(
        spark,
        lambda table: read_verified(spark, table, *locations[table.name]),
        sources,
    )
    with scratch_scope(spark), store.transaction() as txn:
        state = _BuildState(txn, sound=dict(zip(locations, raw_dfs)))
        state.run(layers)
        txn.replace(BUILD_REPORT, union_all(state.audits))
        views = {
            model.name: {
                name: locations[name] for name in model.inputs if name in locations
            }
            for model in models
            if model.name in state.sound and not model.is_mart
        }
        txn.mark(_VIEWS, txn.progress(_VIEWS, {}) | views)

    report = open_warehouse(spark, target, database)
    if state.failed:
        skipped = [
            model.name
            for model in models
            if model.name not in state.sound | state.failed
        ]
        raise BuildFailedError(state.failed, skipped)
    return report


def open_warehouse(
    spark: SparkSession, warehouse: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Register the models published under ``warehouse`` in the catalog ``database`` and return their latest audit.

    Builds do this automatically, and a persistent catalog retains the entries. Call it directly for any other catalog.
    """
    store = TableStore(spark, warehouse)
    ensure_database(spark, database, store.root)
    views = store.progress(_VIEWS, {})

    def register_model(model: Model) -> None:
        if model.name in store:
            register_table(
                spark,
                f"{database}.{model.name}",
                store.schema(model.name),
                store.folders(model.name),
            )
        elif model.name in views:
            inputs = {name: f"{database}.{name}" for name in model.inputs}
            for name, locations in views[model.name].items():
                inputs[name] = f"{database}.raw_{name}"
                register_table(
                    spark,
                    inputs[name],
                    StructType.fromDDL(table_named(name).ddl),
                    locations,
                )
            register_view(
                spark, f"{database}.{model.name}", model.build.format_map(inputs)
            )

    models = [model for layer in model_layers() for model in layer]
    dependent_views = [
        model for model in models if not model.is_mart and views.keys() & model.inputs
    ]
    concurrently(
        spark,
        register_model,
        [model for model in models if model not in dependent_views],
    )
    concurrently(spark, register_model, dependent_views)
    return store.read(BUILD_REPORT)


def register_views(spark: SparkSession, source: str, as_of: date | None = None) -> None:
    """Register all 16 models as temporary views over the raw tables in ``source``; nothing is executed or written."""
    dfs = scan_tables(spark, source)
    for layer in model_layers(as_of):
        for model in layer:
            dfs[model.name] = model.rows(dfs)
            dfs[model.name].createOrReplaceTempView(model.name)
