"""Register job output as tables and views in the Spark catalog for SQL users and reporting tools.

Tables are external: replacing one points it at new files without deleting the old ones.
Locations are fully qualified because the catalog resolves relative paths against its warehouse directory.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod
from pyspark.sql.types import StructType

from tillbook.sources.folders import qualify_path

DEFAULT_DATABASE = "shop"


@dataclass(frozen=True)
class Bucketing:
    """A table's bucketing, sorting and partitioning spec, used in place of indexes.

    Tables with the same bucket count join on ``bucket_by`` without a shuffle. Lookups on ``sort_by`` use statistics
    to skip row groups and pages. Filters on ``partition_by`` benefit from partition pruning.
    """

    bucket_by: str
    buckets: int
    sort_by: str
    partition_by: tuple[str, ...] = ()

    @property
    def clauses(self) -> str:
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        return f"{partition_clause} CLUSTERED BY ({self.bucket_by}) SORTED BY ({self.sort_by}) INTO {self.buckets} BUCKETS"


def ensure_database(spark: SparkSession, database: str, folder: str) -> None:
    """Create the catalog database at ``folder`` if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {{folder}}",
        folder=qualify_path(spark, folder),
    )


def register_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    folders: Sequence[str],
    bucketing: Bucketing | None = None,
) -> None:
    """Register the Parquet files in ``folders`` as an external table, or an empty view if there are no folders."""
    column_types = {
        f"`{field.name}`": field.dataType.simpleString() for field in schema
    }
    if not folders:
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS {column}"
            for column, dtype in column_types.items()
        )
        register_view(spark, name, f"SELECT {null_columns} WHERE false")
        return
    _drop_table_or_view(spark, name)
    schema_ddl = ", ".join(
        f"{column} {dtype}" for column, dtype in column_types.items()
    )
    statement = f"CREATE TABLE {name} ({schema_ddl}) USING parquet {bucketing.clauses if bucketing else ''}"
    spark.sql(
        f"{statement} LOCATION {{location}}",
        location=_build_location_glob([qualify_path(spark, x) for x in folders]),
    )
    if bucketing and bucketing.partition_by:
        spark.catalog.recoverPartitions(name)


def register_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a persistent view, visible to every session that shares the catalog."""
    _drop_table_or_view(spark, name)
    spark.sql(f"CREATE VIEW {name} AS {query}")


def write_bucketed(rows: DataFrame, bucketing: Bucketing, folder: str) -> None:
    """Write bucketed Parquet to a new folder. Pass the same ``bucketing`` to :func:`register_table`."""
    # Spark only supports bucketed writes to catalog tables, so create one for the duration of the write.
    staging_table = f"tillbook_incoming_{uuid.uuid4().hex}"
    # Rebalance by bucket ID to limit the number of output files.
    with_bucket_df = rows.withColumn(
        "_bucket", pmod(F.hash(bucketing.bucket_by), bucketing.buckets)
    )
    (
        with_bucket_df.hint("rebalance", *bucketing.partition_by, "_bucket")
        .drop("_bucket")
        .write.partitionBy(*bucketing.partition_by)
        .bucketBy(bucketing.buckets, bucketing.bucket_by)
        .sortBy(bucketing.sort_by)
        .saveAsTable(
            staging_table,
            format="parquet",
            path=qualify_path(rows.sparkSession, folder),
        )
    )
    _drop_table_or_view(rows.sparkSession, staging_table)


def _build_location_glob(folders: Sequence[str]) -> str:
    """Combine multiple folders into a glob pattern, since a table can only have one location."""
    if len(folders) == 1:
        return folders[0]
    root = commonprefix(folders).rpartition("/")[0]
    return (
        f"{root}/{{{','.join(folder.removeprefix(f'{root}/') for folder in folders)}}}"
    )


def _drop_table_or_view(spark: SparkSession, name: str) -> None:
    if not spark.catalog.tableExists(name):
        return
    table_type = spark.catalog.getTable(name).tableType
    if table_type not in ("EXTERNAL", "VIEW"):
        raise ValueError(
            f"{name} is not an external table, so replacing it would delete its data"
        )
    spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")
