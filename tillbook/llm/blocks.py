"""Join every token of a corpus to a table keyed by token, without shuffling the token occurrences.

A **block** is a few megabytes of whole documents, dictionary-encoded as its distinct tokens plus a
dictionary index for each position. A block sends each **shard** of the key space one packed request with
its distinct keys and receives one packed reply. Each key is requested once per block regardless of its
frequency, so there are no hot keys. Blocks are stored in a table bucketed by block ID, so joining the
replies back shuffles only the replies, not the positions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    monotonically_increasing_id,
    sort_array,
    struct,
    zeroifnull,
)

from tillbook.llm import arrays
from tillbook.llm.columns import text_or_empty
from tillbook.llm.tasks import (
    Columns,
    map_partitions,
    map_text_batches,
    map_rows,
    pieces,
)
from tillbook.sources.folders import materialize_bucketed

# Maps texts to a flat array of their tokens and the token count of each text.
Tokeniser = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

MESSAGES_SCHEMA = "block bigint, shard int, content binary"
BLOCK_BYTES = 6 << 20

_REQUEST_BATCH_BYTES = 5 << 20


@dataclass(frozen=True)
class Blocks:
    """A corpus as rows of (``block``, ``doc_ids``, ``positions``, ``dictionary``), with token and entry counts."""

    rows: DataFrame
    n_tokens: int
    n_entries: int


def words_and_end(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lower-case A-Z, split on ASCII whitespace and append an empty token as the end-of-text marker."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    terminated = pc.if_else(
        pc.equal(trimmed, ""), trimmed, pc.binary_join_element_wise(trimmed, "", " ")
    )
    tokens = pc.ascii_split_whitespace(terminated)
    return tokens.flatten(), tokens.value_lengths().to_numpy()


def write_blocks(
    docs: DataFrame, tokenise: Tokeniser, block_bytes: int = BLOCK_BYTES
) -> Blocks:
    """Tokenise (``doc_id``, ``text``) into blocks in shared scratch space. Null text is treated as empty."""

    def encode(batch: pa.RecordBatch) -> Columns:
        tokens, lengths = tokenise(batch["text"])
        encoded_tokens = tokens.dictionary_encode()
        dictionary = encoded_tokens.dictionary.cast(pa.large_binary())
        # Sort by hash so that each shard's entries are contiguous for any number of shards.
        order = np.argsort(arrays.hash_strings(dictionary))
        indices = np.argsort(order).astype(np.int32)[encoded_tokens.indices.to_numpy()]
        counts = np.bincount(indices, minlength=len(order))
        return {
            "doc_ids": arrays.to_list_array(np.array([len(batch)]), batch["doc_id"]),
            "positions": [_pack_positions(lengths, indices, counts)],
            "dictionary": [
                arrays.pack(*arrays.strings_to_buffers(dictionary.take(order)), counts)
            ],
            "n_tokens": [len(indices)],
            "n_entries": [len(order)],
        }

    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    schema = "doc_ids array<bigint>, positions binary, dictionary binary, n_tokens bigint, n_entries bigint"
    encoded = map_text_batches(texts, encode, schema, piece_bytes=block_bytes)
    # Block boundaries depend on row order, so materialize them to keep them stable for downstream steps.
    blocks_df = materialize_bucketed(
        encoded.withColumn("block", monotonically_increasing_id()), "block"
    )
    totals = blocks_df.agg(
        zeroifnull(F.sum("n_tokens")), zeroifnull(F.sum("n_entries"))
    ).first()
    return Blocks(blocks_df.drop("n_tokens", "n_entries"), *totals)


def _pack_positions(
    lengths: np.ndarray, indices: np.ndarray, counts: np.ndarray
) -> bytes:
    """Pack dictionary indices as frequency ranks, which are mostly small and so compress better."""
    ranks = np.argsort(np.argsort(-counts, kind="stable")).astype(np.int32)
    return arrays.pack(lengths.astype(np.int64), ranks.take(indices), counts)


def read_positions(positions: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count of each document in a block and the dictionary index of each token."""
    lengths, ranks, counts = arrays.unpack(positions)
    return lengths, np.argsort(-counts, kind="stable").astype(np.int32).take(ranks)


def shard_count(n_keys: int, keys_per_shard: int) -> int:
    return max(1, -(-n_keys // keys_per_shard))


def shard_slices(hashes: np.ndarray, n_shards: int) -> Iterator[tuple[int, slice]]:
    """Range-partition sorted 64-bit hashes into (shard, slice) pairs."""
    return run_slices((hashes >> 32) * n_shards >> 32)


def run_slices(shards: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Return a (shard, slice) pair for each run of equal shard IDs."""
    bounds = [*np.flatnonzero(arrays.run_starts(shards)), len(shards)]
    return (
        (int(shards[start]), slice(start, end))
        for start, end in zip(bounds, bounds[1:])
    )


def build_requests(block: int, payloads: dict[int, bytes]) -> Columns:
    """Build a block's request messages from payloads keyed by shard."""
    return {
        "block": [block] * len(payloads),
        "shard": list(payloads),
        "content": list(payloads.values()),
    }


def build_replies(
    shard: int,
    senders: Sequence[int],
    offsets: np.ndarray,
    pack: Callable[[slice], bytes],
) -> Columns:
    """Build a shard's reply messages. ``pack`` serialises the results for one sender's slice of the keys."""
    payloads = [pack(slice(start, end)) for start, end in zip(offsets, offsets[1:])]
    return {"block": senders, "shard": [shard] * len(senders), "content": payloads}


def build_dictionary_requests(blocks: Blocks, n_shards: int) -> DataFrame:
    """Build requests containing each block's distinct tokens and their counts; see :func:`read_dictionaries`."""

    def split_by_shard(block: int, dictionary: bytes) -> Columns:
        tokens, counts, _ = read_dictionaries([dictionary])
        parts = shard_slices(arrays.hash_strings(tokens), n_shards)
        payloads = {
            shard: arrays.pack(*arrays.strings_to_buffers(tokens[part]), counts[part])
            for shard, part in parts
        }
        return build_requests(block, payloads)

    return map_rows(
        blocks.rows.select("block", "dictionary"), split_by_shard, MESSAGES_SCHEMA
    )


def read_dictionaries(
    packed: Sequence[bytes],
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Unpack full or partial dictionaries into concatenated tokens and counts, plus each dictionary's offset."""
    (lengths, data, counts), offsets = arrays.unpack_all(packed)
    return arrays.strings_from_buffers(lengths, data), counts, offsets


def group_by_shard(messages: DataFrame, n_shards: int) -> DataFrame:
    """Group messages into one (``shard``, ``senders``, ``requests``) row per shard, about one row per task.

    Use this when an operation needs all of a shard's keys at once and ``n_shards`` was sized from the key count.
    """
    grouped = messages.repartition(n_shards, "shard").groupBy("shard")
    grouped = grouped.agg(collect_list(struct("block", "content")).alias("all"))
    return grouped.select(
        "shard", col("all.block").alias("senders"), col("all.content").alias("requests")
    )


def look_up(
    messages: DataFrame, handler: Callable[[int, list[int], list[bytes]], Columns]
) -> DataFrame:
    """Return the replies from ``handler(shard, senders, requests)``, for shards stored as files.

    Requests are processed in batches of a few megabytes, and a hot shard can be split across any number of tasks.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in pieces(batches, "content", _REQUEST_BATCH_BYTES):
            for shard, part in run_slices(batch["shard"].to_numpy()):
                yield handler(
                    shard,
                    batch["block"][part].to_pylist(),
                    batch["content"][part].to_pylist(),
                )

    return map_partitions(
        messages.hint("rebalance", "shard").sortWithinPartitions("shard"),
        process_partition,
        MESSAGES_SCHEMA,
    )


def with_replies(blocks: DataFrame, messages: DataFrame, output_col: str) -> DataFrame:
    """Add each block's replies as ``output_col``, sorted by shard to match the order of the requested keys."""
    sorted_replies = sort_array(collect_list(struct("shard", "content")))["content"]
    grouped = (
        messages.repartition("block")
        .groupBy("block")
        .agg(sorted_replies.alias(output_col))
    )
    joined = blocks.join(grouped.hint("merge"), "block", "left")
    return joined.withColumn(
        output_col, coalesce(output_col, array().cast("array<binary>"))
    )
