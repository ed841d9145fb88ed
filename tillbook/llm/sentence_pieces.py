"""SentencePiece encoding over deduplicated chunks, and decoding.

A **chunk** is a run of whitespace markers plus the text up to the next marker. If no piece in the model has a
marker after other text, no piece can span two chunks, and a text's ids are the concatenation of its chunks' ids.
Each distinct chunk in the corpus is therefore encoded once, and its ids are joined back by position. If the model
always encodes a line feed as a byte piece, each line feed is its own chunk, which greatly reduces chunk cardinality.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tillbook.llm import arrays, blocks
from tillbook.llm.tasks import Columns, iter_rows, map_partitions, map_rows

WORD_BOUNDARY_MARKER = "▁"

# A serialised `normalizer_spec` with an empty character map, no dummy prefix and no whitespace removal. Protocol
# buffers merge appended fields, so appending this to a model disables normalisation for already normalised text.
_IDENTITY_NORMALISER_PROTO = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
_CHUNKS_PER_BATCH = 1 << 17


def encode(
    docs_df: DataFrame,
    model_file: str,
    *,
    decoded: bool = False,
    chunks_per_shard: int = 400_000,
    block_bytes: int = 10 << 20,
) -> DataFrame:
    """Encode (``doc_id``, ``text``) rows as (``doc_id``, ``ids``), matching SentencePiece without BOS or EOS ids.

    Null or empty text produces no ids. Duplicate rows and rows with a null id are encoded like any other, text is
    never truncated, and other columns are ignored. ``model_file`` is read on the driver.
    Raises ``ValueError`` if the model's pieces can span chunks.

    Setting ``decoded`` is equivalent to calling :func:`decode` on the result, but uses one Python worker per task
    instead of two.
    """
    model = docs_df.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())
    pieces = _load_processor(model.value).id_to_piece(
        list(range(_load_processor(model.value).vocab_size()))
    )
    if spanning_pieces := [
        piece
        for piece in pieces
        if re.search(f"[^{WORD_BOUNDARY_MARKER}]{WORD_BOUNDARY_MARKER}", piece)
    ]:
        raise ValueError(
            f"the piece {spanning_pieces[0]!r} of {model_file} crosses a whitespace marker"
        )
    split_line_feeds = "<0x0A>" in pieces and not any("\n" in piece for piece in pieces)

    def split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return _normalise_and_split(
            _load_processor(model.value), texts, split_line_feeds
        )

    def encode_shard(shard: int, senders: list[int], requests: list[bytes]) -> Columns:
        chunks, _, offsets = blocks.read_dictionaries(requests)
        distinct = chunks.dictionary_encode()
        processor = _load_processor(model.value, normalising=False)
        id_lookup = pa.array(
            map(processor.encode, distinct.dictionary.to_numpy(False)),
            pa.list_(pa.int32()),
        )
        ids = id_lookup.take(distinct.indices)

        def build_reply(part: slice) -> bytes:
            return arrays.pack(
                ids[part].value_lengths().to_numpy(), ids[part].flatten().to_numpy()
            )

        return blocks.build_replies(shard, senders, offsets, build_reply)

    def assemble_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_rows(batches):
            for doc_ids, ids in _iter_document_token_ids(**block):
                text_column = (
                    {"text": _decode_token_ids(_load_processor(model.value), ids)}
                    if decoded
                    else {}
                )
                yield {"doc_id": doc_ids, "ids": ids, **text_column}

    corpus = blocks.write_blocks(docs_df, split_into_chunks, block_bytes)
    n_shards = blocks.shard_count(corpus.n_entries, chunks_per_shard)
    requests_df = blocks.group_by_shard(
        blocks.build_dictionary_requests(corpus, n_shards), n_shards
    )
    replies_df = map_rows(requests_df, encode_shard, blocks.MESSAGES_SCHEMA)
    joined_df = blocks.with_replies(corpus.rows, replies_df, "chunk_ids").select(
        "doc_ids", "positions", "chunk_ids"
    )
    return map_partitions(
        joined_df,
        assemble_documents,
        "doc_id bigint, ids array<int>" + ", text string" * decoded,
    )


def decode(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode (``doc_id``, ``ids``) rows with SentencePiece, returning (``doc_id``, ``ids``, ``text``).

    A null ``ids`` array decodes to an empty string. An array containing a null or an out-of-vocabulary id decodes
    to null. Other columns are ignored.
    """
    model = encoded_df.sparkSession.sparkContext.broadcast(
        Path(model_file).read_bytes()
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            texts = _decode_token_ids(_load_processor(model.value), batch["ids"])
            yield {"doc_id": batch["doc_id"], "ids": batch["ids"], "text": texts}

    ids_df = encoded_df.select(
        col("doc_id").cast("bigint"), col("ids").cast("array<int>")
    )
    return map_partitions(
        ids_df, decode_batches, "doc_id bigint, ids array<int>, text string"
    )


@lru_cache(maxsize=4)
def _load_processor(model: bytes, normalising: bool = True) -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_proto=model if normalising else model + _IDENTITY_NORMALISER_PROTO
    )


def _normalise_and_split(
    processor: SentencePieceProcessor, texts: pa.Array, split_line_feeds: bool
) -> tuple[pa.Array, np.ndarray]:
    """Apply the model's normalisation and split the texts before each run of whitespace markers."""
    normalised = pa.array(
        map(processor.normalize, texts.cast(pa.binary()).to_numpy(False)),
        pa.large_binary(),
    )
    lengths, data = arrays.strings_to_buffers(normalised)
    text_offsets = arrays.lengths_to_offsets(lengths)
    first_byte, second_byte, third_byte = WORD_BOUNDARY_MARKER.encode()
    markers = np.flatnonzero(data[:-2] == first_byte)
    markers = markers[
        (data[markers + 1] == second_byte) & (data[markers + 2] == third_byte)
    ]

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[markers[np.diff(markers, prepend=-4) > 3]] = True
    is_boundary[text_offsets] = True
    if split_line_feeds:
        line_feeds = np.flatnonzero(data == ord("\n"))
        is_boundary[line_feeds] = is_boundary[line_feeds + 1] = True
    boundaries = np.flatnonzero(is_boundary)
    return arrays.strings_from_buffers(np.diff(boundaries), data), np.diff(
        np.searchsorted(boundaries, text_offsets)
    )


def _iter_document_token_ids(
    doc_ids: list[int | None], positions: bytes, chunk_ids: list[bytes]
) -> Iterator[tuple[list[int | None], pa.Array]]:
    """Yield a block's document ids and their token ids in batches."""
    n_chunks, entries = blocks.read_positions(positions)
    id_lookup = (
        arrays.to_list_array(*arrays.unpack_all(chunk_ids)[0])
        if chunk_ids
        else pa.array([], pa.list_(pa.int32()))
    )
    chunk_offsets = arrays.lengths_to_offsets(n_chunks)
    for _, doc_slice in blocks.run_slices(chunk_offsets[:-1] // _CHUNKS_PER_BATCH):
        token_ids = id_lookup.take(
            entries[chunk_offsets[doc_slice.start] : chunk_offsets[doc_slice.stop]]
        )
        doc_offsets = token_ids.offsets.take(
            arrays.lengths_to_offsets(n_chunks[doc_slice])
        )
        yield doc_ids[doc_slice], pa.ListArray.from_arrays(
            doc_offsets, token_ids.values
        )


def _decode_token_ids(
    processor: SentencePieceProcessor, id_lists: pa.Array
) -> pa.Array:
    offsets = arrays.lengths_to_offsets(
        id_lists.value_lengths().fill_null(0).to_numpy()
    )
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    invalid_positions = np.flatnonzero((ids < 0) | (ids >= processor.vocab_size()))
    invalid_rows = set(np.searchsorted(offsets, invalid_positions, "right") - 1)
    texts = (
        (
            None
            if row in invalid_rows
            else processor.decode(ids[offsets[row] : offsets[row + 1]].tolist())
        )
        for row in range(len(id_lists))
    )
    return pa.array(texts, pa.string())
