"""Utilities for Hadoop-compatible file systems, and scratch space that survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillbook.session import is_local, overridden

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def _get_fs_and_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder does not exist."""
    file_system, path = _get_fs_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def move(spark: SparkSession, location: str, destination: str) -> None:
    """Move a file or folder within its file system. The destination must not exist."""
    file_system, path = _get_fs_and_path(spark, location)
    _, new_path = _get_fs_and_path(spark, destination)
    file_system.mkdirs(new_path.getParent())
    if file_system.exists(new_path) or not file_system.rename(path, new_path):
        raise OSError(f"could not move {location} to {destination}")


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = _get_fs_and_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a UTF-8 text file using :func:`create_file`."""
    create_file(spark, location, text.encode())


def create_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Atomically create a small file. It must not already exist."""
    file_system, path = _get_fs_and_path(spark, location)
    _, temp_path = _get_fs_and_path(spark, f"{location}.{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(f"{location} was written by another job")


def _scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if is_local(spark):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def create_scratch_folder(
    spark: SparkSession,
    purpose: str,
    *,
    lasting: bool = False,
    within: str | None = None,
) -> str:
    """A new folder under ``spark.checkpoint.dir``, or ``within`` another folder.

    It is removed when the enclosing :func:`scratch_scope` ends; without one, or if ``lasting``, with the application.
    """
    folder = f"{(within or _scratch_root(spark)).rstrip('/')}/tillbook-{purpose}-{uuid.uuid4().hex}"
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)
    scope = _scoped_folders.get()
    if lasting or scope is None:
        file_system.deleteOnExit(path)
    else:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit, so they do not accumulate in long-running jobs."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            file_system, path = _get_fs_and_path(spark, folder)
            file_system.delete(path, True)


def materialize(
    rows: DataFrame,
    *,
    partition_by: Sequence[str] = (),
    reader: SparkSession | None = None,
) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back, using the ``reader`` session if given.

    This truncates lineage and avoids recomputing a reused result. Unlike caching, it survives executor
    loss, and it gives the planner an accurate size for deciding whether to broadcast.
    """
    spark = reader or rows.sparkSession
    folder = f"{create_scratch_folder(spark, 'step')}/rows"
    rows.write.partitionBy(*partition_by).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Like :func:`materialize`, but bucket by ``key`` so that later joins on it do not shuffle this side.

    Each task writes one file per bucket it has rows for, so this is best suited to a small number of large rows.
    """
    spark = rows.sparkSession
    staging_table = f"tillbook_step_{uuid.uuid4().hex}"
    folder = qualify_path(spark, f"{create_scratch_folder(spark, 'step')}/rows")
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.write.bucketBy(num_buckets, key).saveAsTable(
        staging_table, format="parquet", path=folder
    )
    try:
        return spark.table(staging_table)
    finally:
        # Safe to drop: the DataFrame has already resolved the table, and an external table's files are retained.
        spark.sql(f"DROP TABLE {staging_table}")


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step computation and clean up its intermediate files."""
    folder = f"{create_scratch_folder(spark, 'step')}/rows"
    with freeing_disk(spark):
        rows = compute()
        rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def freeing_disk(spark: SparkSession) -> Iterator[None]:
    """Open a :func:`scratch_scope` that also deletes each action's shuffle files as soon as the action finishes."""
    with scratch_scope(spark), overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        yield
