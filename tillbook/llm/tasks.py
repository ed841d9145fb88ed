"""Run vectorised Python functions on the executors, over batches of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.arrays import lengths_to_offsets, run_starts
from tillbook.sources import folders

Columns = Mapping[str, object]

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def pieces(
    batches: Iterable[pa.RecordBatch], column: str, piece_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``piece_bytes`` of text in ``column``. Oversized rows are never split."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + 1
        )
        n_slices = -(-offsets[-1] // piece_bytes)
        boundaries = [
            *np.flatnonzero(run_starts(offsets[:-1] * n_slices // max(offsets[-1], 1))),
            len(batch),
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    *,
    piece_bytes: int,
) -> DataFrame:
    """Apply ``func`` to each batch slice that :func:`pieces` yields for a DataFrame with a ``text`` column."""
    return map_partitions(
        df, lambda batches: map(func, pieces(batches, "text", piece_bytes)), schema
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each whole group. The key must keep group sizes bounded."""
    _distribute_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.groupBy(key).applyInArrow(
        lambda group: pa.Table.from_pydict(dict(func(group)), arrow_schema), schema
    )


def map_rows(
    df: DataFrame, func: Callable[..., Columns], schema: StructType | str
) -> DataFrame:
    """Call ``func`` with each row's columns as keyword arguments. Intended for DataFrames with a few large rows."""
    return map_partitions(
        df, lambda batches: (func(**row) for row in iter_rows(batches)), schema
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, object]]:
    """Iterate over rows as Python dicts, converting one row at a time."""
    return (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column names to arrays or lists."""
    _distribute_library(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)
        # Python workers are reused, so release this task's memory before the worker goes idle.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def _distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per SparkContext, so that it need not be installed on them."""
    if spark.sparkContext in _contexts_with_library:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, source in _iter_source_files(resources.files("tillbook"), "tillbook"):
            archive.writestr(name, source)
    location = f"{folders.create_scratch_folder(spark, 'code', lasting=True)}/tillbook-tasks.zip"
    folders.create_file(spark, location, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(folders.qualify_path(spark, location))
    _contexts_with_library.add(spark.sparkContext)


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
