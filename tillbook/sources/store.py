"""A table store with atomic multi-table commits.

Overwriting Parquet in place loses data if the job fails midway, and is not atomic across tables.
Jobs therefore write to new folders and commit by creating one small manifest that lists the current
folders of every table and records the job's progress::

    <root>/<table>/<write id>/[_part=<value>/]*.parquet
    <root>/_manifests/<version>.json

Committed files are never modified or deleted, so writes do not affect readers. A store supports one writer at a time.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, dayofmonth, lit, month, year
from pyspark.sql.types import StructType

from tillbook.operators.relational import empty_dataframe, latest_per_key
from tillbook.sources import folders

_PARTITION_COLUMN = "_part"
_WHOLE_TABLE = "all"
# Appended batches are compacted at this threshold to limit a stream's file count and manifest size.
_BATCH_PREFIX, _MAX_LOOSE_BATCHES = "batch:", 100
# Upserts go to a change log table with this suffix until they exceed this fraction of the base table's row count.
_CHANGES_SUFFIX = "_changes"
_COMPACTION_SHARE = 0.5


def by_month(column: str) -> Column:
    """Return a yyyyMM partition expression for a date or timestamp_ntz column."""
    return year(column) * 100 + month(column)


def by_day(column: str) -> Column:
    """Return a yyyyMMdd partition expression for a date or timestamp_ntz column."""
    return by_month(column) * 100 + dayofmonth(column)


def get_partition_values(df: DataFrame, partition_by: Column) -> list[str]:
    """Collect the distinct partition values in ``df``. The result is bounded by the partition key's cardinality."""
    return [str(row[0]) for row in df.select(partition_by).distinct().collect()]


def _write_and_count(
    write: Callable[[str, DataFrame], DataFrame], name: str, df: DataFrame
) -> int:
    """Write ``df`` to a table and return the row count, observed during the write to avoid a second scan."""
    observation = Observation()
    write(name, df.observe(observation, count("*").alias("rows")))
    return observation.get["rows"]


class _Snapshot:
    """The tables and progress markers recorded in one manifest."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict[str, Any]):
        self.spark = spark
        self.root = root
        self._manifest = manifest

    def __contains__(self, name: str) -> bool:
        return name in self._manifest["tables"]

    def progress(self, key: str, default: Any = None) -> Any:
        """Return a progress marker that a job stored with its output."""
        return self._manifest["progress"].get(key, default)

    def folders(
        self, name: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return a table's folders, optionally limited to the given partitions."""
        if name not in self:
            raise KeyError(f"{self.root} has no table {name!r}")
        parts = self._parts(name)
        selected_parts = (
            parts.keys() if partitions is None else parts.keys() & partitions
        )
        return [f"{self.root}/{parts[part]}" for part in sorted(selected_parts)]

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._manifest["tables"][name]["schema"])

    def read(
        self,
        name: str,
        partitions: Collection[str] | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read a Parquet table, optionally pruned to ``partitions`` or filtered by a semi join with ``matching``."""
        paths = self.folders(name, partitions)
        schema = self.schema(name)
        df = (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, schema)
        )
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi").select(*schema.names)
        if name + _CHANGES_SUFFIX not in self or not self._parts(
            name + _CHANGES_SUFFIX
        ):
            return df
        key = self.progress(name + _CHANGES_SUFFIX)["key"]
        changes_df = self.read(name + _CHANGES_SUFFIX, None, matching)
        latest_df = (
            latest_per_key(changes_df, key, ["_version"])
            .where("NOT _removed")
            .select(*schema.names)
        )
        return latest_df.unionByName(df.join(changes_df, key, "left_anti"))

    def _parts(self, name: str) -> dict[str, str]:
        return self._manifest["tables"][name]["parts"] if name in self else {}


class Transaction(_Snapshot):
    """Uncommitted changes to a store, invisible to other readers. Threads may write different tables concurrently."""

    def __init__(self, committed: _Snapshot):
        super().__init__(
            committed.spark, committed.root, copy.deepcopy(committed._manifest)
        )
        self._committed = committed

    def mark(self, key: str, value: Any) -> None:
        """Record a progress marker so that a restarted job knows what has already been processed."""
        self._manifest["progress"][key] = value

    def replace(
        self, name: str, df: DataFrame, partition_by: Column | None = None
    ) -> DataFrame:
        """Overwrite a table and return the written data. ``partition_by`` must evaluate to integers."""
        if partition_by is None:
            self.replace_files(name, df.schema, df.write.parquet)
        else:
            self._set(name, df.schema, self._write_partitions(name, df, partition_by))
        return self.read(name)

    def clear(self, name: str, schema: StructType) -> None:
        """Truncate a table, creating it if it does not exist."""
        self._set(name, schema, {})

    def replace_files(
        self, name: str, schema: StructType, write: Callable[[str], None]
    ) -> None:
        """Overwrite a table with the files that ``write`` creates in a new folder. No output leaves it empty."""
        folder = self._new_folder(name)
        write(f"{self.root}/{folder}")
        was_written = folders.exists(self.spark, f"{self.root}/{folder}")
        self._set(name, schema, {_WHOLE_TABLE: folder} if was_written else {})

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: Column,
        partitions: Collection[str],
    ) -> None:
        """Overwrite the given partitions with ``df``. Other partitions are neither read nor written."""
        written_parts = self._write_partitions(name, df, partition_by)
        if unexpected_parts := written_parts.keys() - partitions:
            raise ValueError(
                f"rows for {name} fall outside the partitions being replaced: {sorted(unexpected_parts)}"
            )
        self._set(
            name, df.schema, self._parts_without(name, partitions) | written_parts
        )

    def merge(
        self,
        name: str,
        changes_df: DataFrame,
        partition_by: Column,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Rewrite the partitions affected by ``changes_df`` as ``combine(existing_df, changes_df)``.

        If the table does not exist, it is created from ``changes_df`` alone.
        """
        if name not in self:
            self.replace(name, changes_df, partition_by)
        elif partitions := get_partition_values(changes_df, partition_by):
            self.replace_partitions(
                name,
                combine(self.read(name, partitions), changes_df),
                partition_by,
                partitions,
            )

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        removed: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` and delete the keys in ``removed``, writing only the changes. Keys must be unique across both.

        This merge-on-read approach suits keys scattered across a table. The table is compacted only once the change
        log exceeds half its row count, so write amplification averages at most a few rows per changed row.
        """
        changelog = name + _CHANGES_SUFFIX
        if name in self:
            state = self.progress(changelog)
            changes_df = df.withColumn("_removed", lit(False))
            if removed is not None:
                changes_df = changes_df.unionByName(
                    removed.select(*key, lit(True).alias("_removed")), True
                )
            changes_df = changes_df.withColumn("_version", lit(state["version"]))
            state["changed_rows"] += _write_and_count(
                self.append, changelog, changes_df
            )
            state["version"] += 1
            if state["changed_rows"] <= _COMPACTION_SHARE * state["settled_rows"]:
                return
            df = self.read(name)
            self.clear(changelog, self.schema(changelog))
        base_row_count = _write_and_count(
            self.replace, name, df.sortWithinPartitions(*key)
        )
        self.mark(
            changelog,
            {
                "key": list(key),
                "settled_rows": base_row_count,
                "changed_rows": 0,
                "version": 0,
            },
        )

    def append(self, name: str, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``df`` to a table and return the written rows. An earlier batch with the same ``label`` is replaced."""
        self._combine_batches(name)
        folder = self._new_folder(name)
        df.write.parquet(f"{self.root}/{folder}")
        part = label or f"{_BATCH_PREFIX}{folder}"
        self._set(name, df.schema, self._parts(name) | {part: folder})
        return self.read(name, [part])

    def restore(self, name: str) -> None:
        """Roll back this transaction's changes to one table."""
        self._manifest["tables"].pop(name, None)
        if name in self._committed:
            self._manifest["tables"][name] = self._committed._manifest["tables"][name]

    def _combine_batches(self, name: str) -> None:
        batches = [part for part in self._parts(name) if part.startswith(_BATCH_PREFIX)]
        if len(batches) >= _MAX_LOOSE_BATCHES:
            df = self.read(name, batches)
            folder = self._new_folder(name)
            df.hint("rebalance").write.parquet(f"{self.root}/{folder}")
            self._set(
                name, df.schema, self._parts_without(name, batches) | {folder: folder}
            )

    def _parts_without(
        self, name: str, excluded_parts: Collection[str]
    ) -> dict[str, str]:
        current_parts = self._parts(name)
        return {
            part: current_parts[part] for part in current_parts.keys() - excluded_parts
        }

    def _write_partitions(
        self, name: str, df: DataFrame, partition_by: Column
    ) -> dict[str, str]:
        folder = self._new_folder(name)
        # Rebalancing avoids small files while still splitting large partitions across tasks.
        rebalanced_df = df.withColumn(_PARTITION_COLUMN, partition_by).hint(
            "rebalance", _PARTITION_COLUMN
        )
        rebalanced_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            f"{self.root}/{folder}"
        )
        prefix = f"{_PARTITION_COLUMN}="
        entries = folders.list_names(self.spark, f"{self.root}/{folder}")
        return {
            entry.removeprefix(prefix): f"{folder}/{entry}"
            for entry in entries
            if entry.startswith(prefix)
        }

    def _set(self, name: str, schema: StructType, parts: dict[str, str]) -> None:
        self._manifest["tables"][name] = {"schema": schema.jsonValue(), "parts": parts}

    @staticmethod
    def _new_folder(name: str) -> str:
        return f"{name}/{uuid.uuid4().hex}"


class TableStore(_Snapshot):
    """The committed tables under ``root``, which need not exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root.rstrip("/"), {"tables": {}, "progress": {}})
        self._version = self._latest_version()
        if self._version:
            self._manifest = json.loads(
                folders.read_text(spark, self._manifest_path(self._version))
            )

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's writes atomically on exit. Nothing is committed if the block raises."""
        txn = Transaction(self)
        yield txn
        if txn._manifest != self._manifest:
            folders.create_text(
                self.spark,
                self._manifest_path(self._version + 1),
                json.dumps(txn._manifest),
            )
            self._manifest = txn._manifest
            self._version += 1

    def superseded_folders(self) -> list[str]:
        """List folders that no current table references, for a retention policy to delete while no job is writing."""
        unreferenced = []
        for name in self._manifest["tables"]:
            active_ids = {folder.split("/")[1] for folder in self._parts(name).values()}
            write_ids = folders.list_names(self.spark, f"{self.root}/{name}")
            unreferenced += [
                f"{self.root}/{name}/{write_id}"
                for write_id in write_ids
                if write_id not in active_ids
            ]
        return unreferenced

    def _latest_version(self) -> int:
        names = folders.list_names(self.spark, f"{self.root}/_manifests")
        return max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ),
            default=0,
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:010d}.json"
