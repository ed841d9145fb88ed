"""Deduplicate lines across documents using a sharded minimal perfect hash index.

A line's **key** is the line with ASCII whitespace trimmed and A-Z lower-cased. The index has one slot per distinct key
in the corpus, storing a fingerprint, a document count and, for duplicate keys, the minimum ``doc_id``. A line that
occurs once takes under 6 bytes. The lines themselves are never shuffled, joined or regrouped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    lit,
    octet_length,
    pmod,
    replace,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillbook.llm import arrays, blocks, shared_files
from tillbook.llm.columns import join_null_safe, let, positions, text_or_empty
from tillbook.llm.perfect_hash import NO_SLOT, PerfectHash
from tillbook.llm.succinct import BitVector
from tillbook.llm.tasks import (
    Columns,
    map_groups,
    map_partitions,
    map_text_batches,
    pieces,
)
from tillbook.sources import folders

_MAX_DOC_COUNT = 255
_CHUNK_BYTES = 16 << 20


@dataclass(frozen=True)
class LineIndex:
    """Location and metadata of a sharded line index."""

    folder: str
    min_chars: int
    n_shards: int
    n_keys: int
    n_bytes: int


def dedupe_lines(
    docs: DataFrame, *, min_chars: int = 10, min_docs: int = 2
) -> DataFrame:
    """Index a corpus and deduplicate its lines with :func:`drop_repeated_lines`."""
    folder = folders.create_scratch_folder(docs.sparkSession, "line-index")
    return drop_repeated_lines(
        docs, build_index(docs, folder, min_chars=min_chars), min_docs=min_docs
    )


def build_index(
    docs: DataFrame, folder: str, *, min_chars: int = 10, keys_per_shard: int = 250_000
) -> LineIndex:
    """Index line keys of at least ``min_chars`` code points from (``doc_id``, ``text``) rows into a shared ``folder``.

    Rows with the same ``doc_id`` count as one document. Rows with a null ``doc_id`` are not indexed.
    """
    folder = folders.qualify_path(docs.sparkSession, folder)

    def write_shard(keys: pa.Table) -> Columns:
        shard, keys = keys["shard"][0].as_py(), keys.drop_null()
        columns = (
            keys[name].to_numpy() for name in ("high", "low", "n_docs", "first_doc")
        )
        return {
            "size": [
                shared_files.write_arrays(
                    _shard_path(folder, shard), _Shard.encode(*columns)
                )
            ]
        }

    with folders.freeing_disk(docs.sparkSession):
        occurrences_df = _line_keys(
            docs.where(col("doc_id").isNotNull()), min_chars
        ).select("high", "low", "doc_id")
        aggregations = [
            count_distinct("doc_id").alias("n_docs"),
            F.min("doc_id").alias("first_doc"),
        ]
        keys_df = folders.materialize(
            occurrences_df.groupBy("high", "low").agg(*aggregations)
        )
        n_keys = keys_df.count()
        n_shards = blocks.shard_count(n_keys, keys_per_shard)
        # Add a null-key placeholder row per shard so that empty shards are written too.
        placeholders_df = docs.sparkSession.range(n_shards).toDF("shard")
        sharded_df = keys_df.withColumn("shard", pmod("high", n_shards)).unionByName(
            placeholders_df, allowMissingColumns=True
        )
        n_bytes = (
            map_groups(sharded_df, "shard", write_shard, "size bigint")
            .agg(F.sum("size"))
            .first()[0]
        )
    return LineIndex(folder, min_chars, n_shards, n_keys, n_bytes)


def drop_repeated_lines(
    docs: DataFrame,
    index: LineIndex,
    *,
    min_docs: int = 2,
    most_mapped_bytes: int = 1 << 30,
) -> DataFrame:
    """Drop lines whose key occurs in at least ``min_docs`` documents, except from the one with the lowest ``doc_id``.

    Returns all input rows and columns, with ``text`` set to the remaining lines joined by newlines. Adds ``n_lines``
    (before deduplication) and ``n_dropped``, overwriting any columns with those names. Null or empty text counts as one
    empty line and is returned as an empty string, as is text whose lines are all dropped. Duplicate rows get the same
    result. A row with a null ID loses every line that is duplicated among the other documents.

    If the index size is at most ``most_mapped_bytes``, tasks memory-map its shards and probe them map-side, without a
    shuffle. Otherwise, the probes are sorted by shard so that each task maps one shard at a time. Both strategies give
    the same result. The false positive probability for a key that was not indexed is 2^-32.
    """
    if not 2 <= min_docs <= _MAX_DOC_COUNT:
        raise ValueError(f"min_docs must be from 2 to {_MAX_DOC_COUNT}")
    docs = docs.drop("n_lines", "n_dropped")
    # Nest the passthrough columns in a struct to avoid name collisions with intermediate columns.
    input_df = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        struct("*").dropFields("text").alias("others"),
    )
    probe = _probe_in_place if index.n_bytes <= most_mapped_bytes else _probe_by_shard

    def filter_lines(lines: Column) -> Column:
        return transform(
            array_except(positions(size(lines)), "dropped"), lambda i: lines[i]
        )

    deduped_text = array_join(let(split("text", "\n"), filter_lines), "\n")
    text = when(size("dropped") > 0, deduped_text).otherwise(col("text"))
    n_newlines = octet_length("text") - octet_length(replace("text", lit("\n")))
    return probe(input_df, index, min_docs).select(
        *(
            (text if name == "text" else col("others")[name]).alias(name)
            for name in docs.columns
        ),
        (n_newlines + 1).cast("bigint").alias("n_lines"),
        size("dropped").cast("bigint").alias("n_dropped"),
    )


def _probe_in_place(docs: DataFrame, index: LineIndex, min_docs: int) -> DataFrame:
    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        load_shard = _make_shard_loader(index, keep=index.n_shards)
        for batch in pieces(batches, "text", _CHUNK_BYTES):
            row_indices, line_numbers, high, low = _hash_lines(
                batch["text"], index.min_chars
            )
            drop_mask = _duplicate_line_mask(
                load_shard,
                index.n_shards,
                high,
                low,
                batch["doc_id"].take(row_indices),
                min_docs,
            )
            dropped_lines = arrays.to_list_array(
                np.bincount(row_indices[drop_mask], minlength=len(batch)),
                line_numbers[drop_mask],
            )
            yield {
                **dict(zip(batch.schema.names, batch.columns)),
                "dropped": dropped_lines,
            }

    return map_partitions(
        docs,
        probe_partition,
        StructType([*docs.schema, *StructType.fromDDL("dropped array<int>")]),
    )


def _probe_by_shard(docs: DataFrame, index: LineIndex, min_docs: int) -> DataFrame:
    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        load_shard = _make_shard_loader(index, keep=1)
        for batch in batches:
            high = batch["high"].to_numpy()
            low = batch["low"].to_numpy()
            duplicates = batch.filter(
                _duplicate_line_mask(
                    load_shard, index.n_shards, high, low, batch["doc_id"], min_docs
                )
            )
            yield {name: duplicates[name] for name in ("doc_id", "text_hash", "line")}

    probes_df = _line_keys(docs, index.min_chars).withColumn(
        "shard", pmod("high", index.n_shards)
    )
    # Range-partition rather than hash by shard, so that the probes for a hot key are also split across partitions.
    probes_df = probes_df.repartitionByRange("shard", "doc_id").sortWithinPartitions(
        "shard"
    )
    duplicates_df = map_partitions(
        probes_df, probe_partition, "doc_id bigint, text_hash bigint, line int"
    )
    duplicates_df = (
        duplicates_df.groupBy("doc_id", "text_hash")
        .agg(collect_set("line").alias("dropped"))
        .hint("rebalance")
    )
    joined_df = join_null_safe(
        docs.withColumn("text_hash", xxhash64("text")),
        duplicates_df,
        ["doc_id", "text_hash"],
        "left",
    )
    return joined_df.withColumn(
        "dropped", coalesce("dropped", array().cast("array<int>"))
    )


class _Shard:
    """An index shard: a perfect hash over its keys and the arrays that the hash indexes."""

    def __init__(self, data: dict[str, np.ndarray]) -> None:
        self._stored = data
        self._hash = PerfectHash(shared_files.extract_by_prefix("hash", data))
        self._repeated = BitVector(shared_files.extract_by_prefix("repeated", data))

    @staticmethod
    def encode(
        high: np.ndarray, low: np.ndarray, n_docs: np.ndarray, min_doc_ids: np.ndarray
    ) -> dict[str, np.ndarray]:
        high = high.view(np.uint64)
        low = low.view(np.uint64)
        hash_arrays = PerfectHash.encode(high, low)
        slot_order = np.argsort(PerfectHash(hash_arrays).slots(high, low))
        is_duplicate = n_docs[slot_order] > 1
        return {
            "fingerprints": low[slot_order].astype(np.uint32),
            "counts": np.minimum(n_docs[slot_order], _MAX_DOC_COUNT).astype(np.uint8),
            "first_docs": min_doc_ids[slot_order[is_duplicate]],
            **shared_files.add_key_prefix("hash", hash_arrays),
            **shared_files.add_key_prefix("repeated", BitVector.encode(is_duplicate)),
        }

    def repeats(
        self, high: np.ndarray, low: np.ndarray, min_docs: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of keys found in at least ``min_docs`` documents, and the minimum ``doc_id`` of each."""
        slots = self._hash.slots(high.view(np.uint64), low.view(np.uint64))
        indices = np.flatnonzero(slots != NO_SLOT)
        indices = indices[self._stored["counts"][slots[indices]] >= min_docs]
        indices = indices[
            self._stored["fingerprints"][slots[indices]]
            == low[indices].astype(np.uint32)
        ]
        return indices, self._stored["first_docs"][self._repeated.rank(slots[indices])]


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:07}.arrow"


def _make_shard_loader(index: LineIndex, keep: int) -> Callable[[int], _Shard]:
    return lru_cache(keep)(
        lambda shard: _Shard(shared_files.load_arrays(_shard_path(index.folder, shard)))
    )


def _duplicate_line_mask(
    load_shard: Callable[[int], _Shard],
    n_shards: int,
    high: np.ndarray,
    low: np.ndarray,
    doc_ids: pa.Array,
    min_docs: int,
) -> np.ndarray:
    """Given each line's key hash and document ID, return a mask of the duplicates retained in another document."""
    is_null_id = doc_ids.is_null().to_numpy(zero_copy_only=False)
    ids = doc_ids.fill_null(0).to_numpy()
    drop_mask = np.zeros(len(high), bool)
    shard_order = np.argsort(high % n_shards)
    for shard, part in blocks.run_slices(high[shard_order] % n_shards):
        line_indices = shard_order[part]
        duplicate_indices, min_doc_ids = load_shard(shard).repeats(
            high[line_indices], low[line_indices], min_docs
        )
        line_indices = line_indices[duplicate_indices]
        drop_mask[line_indices] = is_null_id[line_indices] | (
            ids[line_indices] != min_doc_ids
        )
    return drop_mask


def _hash_lines(
    texts: pa.Array, min_chars: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, line number and both halves of the 128-bit hash for each key of at least ``min_chars``."""
    lines = pc.split_pattern(pc.ascii_lower(texts), "\n")
    keys = pc.ascii_trim_whitespace(lines.flatten())
    eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    digests = b"".join(
        map(
            xxhash.xxh3_128_digest,
            keys.cast(pa.binary()).to_numpy(zero_copy_only=False)[eligible_indices],
        )
    )
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T.copy()
    offsets = arrays.lengths_to_offsets(lines.value_lengths().to_numpy())
    row_indices = np.searchsorted(offsets, eligible_indices, "right") - 1
    return (
        row_indices,
        (eligible_indices - offsets[row_indices]).astype(np.int32),
        high,
        low,
    )


def _line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> Columns:
        row_indices, line_numbers, high, low = _hash_lines(batch["text"], min_chars)
        doc_columns = {
            name: batch[name].take(row_indices) for name in ("doc_id", "text_hash")
        }
        return {**doc_columns, "line": line_numbers, "high": high, "low": low}

    texts_df = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    schema = "doc_id bigint, text_hash bigint, line int, high bigint, low bigint"
    return map_text_batches(
        texts_df.withColumn("text_hash", xxhash64("text")),
        hash_batch,
        schema,
        piece_bytes=_CHUNK_BYTES,
    )
