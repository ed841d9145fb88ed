"""A sharded n-gram language model that can be trained, stored and queried at sizes beyond a single machine.

Tokens are words with A-Z lower-cased, plus one end token per document, which is also the context of its first word.
The model uses interpolated absolute discounting, from an add-one smoothed unigram model up to ``order``, without
pruning.

All windows of ``order`` tokens form one sorted trie, which is range-partitioned into equal-sized shards using sampled
bounds. This splits frequent contexts across shards, and only contexts on a boundary need cross-shard aggregation. Each
shard is a file (:mod:`tillbook.llm.ngram_trie`), queried through batched lookup requests (:mod:`tillbook.llm.blocks`).
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, lit, zeroifnull

from tillbook.llm import arrays, blocks, ngram_trie
from tillbook.llm.shared_files import load_arrays, write_arrays
from tillbook.llm.tasks import Columns, map_rows
from tillbook.sources import folders

SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)

_UNKNOWN_WORD_ID = 0
_SAMPLES_PER_SLICE = 32
# Limit how much data is collected and broadcast. A corpus that would need more shards gets larger shards instead.
_MOST_SLICES, _MOST_SAMPLES = 500_000, 4_000_000
_COUNTED_SLICES_SCHEMA = """
    shard int, windows binary, n_ngrams array<bigint>, seen_once array<bigint>, seen_twice array<bigint>,
    edges array<struct<prefix: array<bigint>, count: bigint, fanout: bigint>>
"""


@dataclass(frozen=True)
class NgramModel:
    """A trained model stored in a shared folder. ``discounts`` and ``n_ngrams`` cover orders 2 to ``order``."""

    folder: str
    order: int
    train_tokens: int
    words_by_shard: list[int]
    discounts: list[float]
    n_ngrams: list[int]
    trie_bytes: int
    cuts: list[list[int]]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NgramModel:
        metadata = json.loads(folders.read_text(spark, f"{folder}/model.json"))
        return cls(**metadata | {"folder": folders.qualify_path(spark, folder)})


def train(
    docs: DataFrame,
    folder: str,
    *,
    order: int = 3,
    keys_per_shard: int = 1_000_000,
    block_bytes: int = blocks.BLOCK_BYTES,
) -> NgramModel:
    """Train a model on all (``doc_id``, ``text``) rows and save it to a new ``folder``.

    Null text is treated as empty and contributes only an end token. Duplicate rows are all counted, and other columns
    are ignored. ``keys_per_shard`` and ``block_bytes`` limit task memory and do not affect scores.
    """
    if order < 2:
        raise ValueError("the order must be at least 2")
    spark = docs.sparkSession
    folder = folders.qualify_path(spark, folder)
    if folders.exists(spark, f"{folder}/model.json"):
        raise FileExistsError(f"{folder} holds a model already")
    with folders.freeing_disk(spark):
        corpus = blocks.write_blocks(docs, blocks.words_and_end, block_bytes)
        n_vocab_shards = min(
            blocks.shard_count(corpus.n_entries, keys_per_shard), _MOST_SLICES
        )
        words_by_shard = _write_vocabulary(corpus, n_vocab_shards, folder)
        encoded_df = _with_word_ids(corpus, words_by_shard, folder).select(
            "block", "positions", "word_ids"
        )
        bounds = _sample_range_bounds(
            encoded_df, order, corpus.n_tokens, keys_per_shard
        )
        counts_df = folders.materialize(
            _count_slices(encoded_df, order, spark.sparkContext.broadcast(bounds))
        )
        discounts, n_ngrams, trie_bytes = _write_slices(counts_df, order, folder)
    model = NgramModel(
        folder,
        order,
        corpus.n_tokens,
        words_by_shard,
        discounts,
        n_ngrams,
        trie_bytes,
        bounds.tolist(),
    )
    folders.create_text(spark, f"{folder}/model.json", json.dumps(asdict(model)))
    return model


def score(
    model: NgramModel, docs: DataFrame, *, block_bytes: int = blocks.BLOCK_BYTES
) -> DataFrame:
    """Score each (``doc_id``, ``text``) row and return a DataFrame with :data:`SCORES_SCHEMA`.

    ``score`` is the log10 probability of the whole text, ``base_score`` is the same under the add-one unigram model
    alone, and ``n_known`` is the number of in-vocabulary tokens. Null or empty text is scored as just the end token.
    Duplicate rows and rows with a null ID are scored normally, and other columns are ignored. If the model was trained
    on an empty corpus, every token is out of vocabulary and both scores are 0.
    """
    order, folder = model.order, model.folder
    unigram_denominator = model.train_tokens + sum(model.words_by_shard) + 1
    bounds = docs.sparkSession.sparkContext.broadcast(
        np.array(model.cuts, np.int64).reshape(-1, order)
    )

    def build_lookup_requests(
        block: int, positions: bytes, word_ids: list[bytes]
    ) -> Columns:
        windows, _ = _EncodedBlock(positions, word_ids).distinct_windows(order)
        return blocks.build_requests(
            block,
            {
                shard: _pack_sorted(windows, part)
                for shard, part in _partition_by_range(windows, bounds.value)
            },
        )

    def look_up_ngrams(
        shard: int, senders: list[int], requests: list[bytes]
    ) -> Columns:
        windows, offsets = _unpack_sorted(requests, order)
        windows, inverse_indices = _deduplicate_windows(windows)
        codes = ngram_trie.NgramTrie(_slice_path(folder, shard), order).look_up(windows)
        codes = codes.reshape(2 * (order - 1), -1).take(inverse_indices, 1)
        return blocks.build_replies(
            shard, senders, offsets, lambda part: arrays.pack(*codes[:, part])
        )

    def score_block(
        doc_ids: list[int | None],
        positions: bytes,
        word_ids: list[bytes],
        codes: list[bytes],
    ) -> Columns:
        encoded = _EncodedBlock(positions, word_ids)
        unigram_probs = (encoded.counts + 1) / unigram_denominator
        token_metrics = {
            "n_known": (encoded.counts > 0).astype(np.int64),
            "base_score": np.log10(unigram_probs),
            "score": np.log10(
                _interpolate(encoded, unigram_probs, codes, order)
                if codes
                else unigram_probs
            ),
        }
        doc_metrics = {
            name: np.add.reduceat(values, encoded.starts)
            for name, values in token_metrics.items()
        }
        return {"doc_id": doc_ids, "n_tokens": encoded.lengths, **doc_metrics}

    def compute_scores() -> DataFrame:
        corpus = blocks.write_blocks(docs, blocks.words_and_end, block_bytes)
        encoded_df = _with_word_ids(corpus, model.words_by_shard, folder)
        query_df = encoded_df.where(lit(model.train_tokens > 0)).select(
            "block", "positions", "word_ids"
        )
        replies_df = blocks.look_up(
            map_rows(query_df, build_lookup_requests, blocks.MESSAGES_SCHEMA),
            look_up_ngrams,
        )
        joined_df = blocks.with_replies(encoded_df, replies_df, "codes")
        return map_rows(
            joined_df.select("doc_ids", "positions", "word_ids", "codes"),
            score_block,
            SCORES_SCHEMA,
        )

    return folders.materialize_result(docs.sparkSession, compute_scores)


class _EncodedBlock:
    """A block's concatenated documents. Words are encoded as indices into sorted ``ids`` to keep windows compact."""

    def __init__(self, positions: bytes, word_ids: Sequence[bytes]) -> None:
        self.lengths, self._entries = blocks.read_positions(positions)
        self.starts = arrays.lengths_to_offsets(self.lengths)[:-1]
        (ids, self._counts), _ = arrays.unpack_all(word_ids)
        unique_indices, self._places = arrays.rank(ids)
        self.ids = ids[unique_indices]

    @property
    def counts(self) -> np.ndarray:
        """The frequency of each token in the training corpus."""
        return self._counts.take(self._entries)

    def windows(self, order: int) -> list[np.ndarray]:
        """Return one window per token, starting at the previous token. Documents are padded with the end token."""
        ends = self.starts + self.lengths - 1
        tokens = self._places.take(self._entries)
        columns = [np.roll(tokens, 1), tokens]
        while len(columns) < order:
            columns.append(np.roll(columns[-1], -1))
            columns[-1][ends] = tokens[-1]
        return columns

    def distinct_windows(self, order: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the sorted distinct windows, as word IDs, and their counts."""
        windows, counts = arrays.count_rows(
            self.windows(order), len(self.ids).bit_length()
        )
        return [self.ids.take(column) for column in windows], counts


def _interpolate(
    encoded: _EncodedBlock,
    probabilities: np.ndarray,
    replies: Sequence[bytes],
    order: int,
) -> np.ndarray:
    """Interpolate each token's probability with successively higher orders, limiting context to its own document."""
    _, inverse_indices = arrays.rank_rows(encoded.windows(order))
    codes, _ = arrays.unpack_all(replies)
    position_in_doc = arrays.concat_ranges(
        np.zeros_like(encoded.lengths), encoded.lengths
    )
    for lag, (weights, backoffs) in enumerate(zip(codes[::2], codes[1::2])):
        indices = np.roll(inverse_indices, lag)
        weight = ngram_trie.DEQUANTISATION_TABLE[weights[indices]]
        backoff = ngram_trie.DEQUANTISATION_TABLE[backoffs[indices]]
        probabilities = np.where(
            position_in_doc >= lag,
            np.minimum(weight + backoff * probabilities, 1),
            probabilities,
        )
    return probabilities


def _write_vocabulary(corpus: blocks.Blocks, n_shards: int, folder: str) -> list[int]:
    """Write each shard's words and counts by descending frequency, and return the vocabulary size per shard."""

    def write_shard(shard: int, requests: list[bytes]) -> Columns:
        words, counts, _ = blocks.read_dictionaries(requests)
        encoded_words = words.dictionary_encode()
        totals = arrays.sum_by(
            encoded_words.indices.to_numpy(), counts, len(encoded_words.dictionary)
        )
        order = np.argsort(-totals)
        lengths, data = arrays.strings_to_buffers(encoded_words.dictionary.take(order))
        write_arrays(
            _vocabulary_path(folder, shard),
            {"lengths": lengths, "data": data, "counts": totals[order]},
        )
        return {"shard": [shard], "n_words": [len(order)]}

    requests_df = blocks.group_by_shard(
        blocks.build_dictionary_requests(corpus, n_shards), n_shards
    ).drop("senders")
    vocab_sizes = dict(
        map_rows(requests_df, write_shard, "shard int, n_words bigint").collect()
    )
    return [vocab_sizes.get(shard, 0) for shard in range(n_shards)]


def _with_word_ids(
    corpus: blocks.Blocks, words_by_shard: Sequence[int], folder: str
) -> DataFrame:
    """Add a ``word_ids`` column with the ID and training count of each entry in a block's dictionary.

    IDs are assigned round-robin across shards, so frequent words get small IDs without a global sort.
    """
    n_shards = len(words_by_shard)
    empty_shards = {
        shard for shard, n_words in enumerate(words_by_shard) if not n_words
    }

    def look_up_words(shard: int, senders: list[int], requests: list[bytes]) -> Columns:
        words, _, offsets = blocks.read_dictionaries(requests)
        ids = np.full(len(words), _UNKNOWN_WORD_ID)
        counts = np.zeros(len(words), np.int64)
        if shard not in empty_shards:
            vocab = load_arrays(_vocabulary_path(folder, shard))
            indices = pc.index_in(
                words, arrays.strings_from_buffers(vocab["lengths"], vocab["data"])
            ).cast(pa.int64())
            in_vocab = indices.is_valid().to_numpy(zero_copy_only=False)
            indices = indices.drop_null().to_numpy()
            ids[in_vocab], counts[in_vocab] = (
                indices * n_shards + shard + 1,
                vocab["counts"][indices],
            )
        return blocks.build_replies(
            shard, senders, offsets, lambda part: arrays.pack(ids[part], counts[part])
        )

    replies_df = blocks.look_up(
        blocks.build_dictionary_requests(corpus, n_shards), look_up_words
    )
    return blocks.with_replies(corpus.rows, folders.materialize(replies_df), "word_ids")


def _sample_range_bounds(
    encoded_df: DataFrame, order: int, n_windows: int, windows_per_shard: int
) -> np.ndarray:
    """Return the lower bound of every shard but the first, using a few samples per shard as in a range shuffle."""
    if n_windows <= windows_per_shard:
        return np.empty((0, order), np.int64)
    n_shards = min(n_windows / windows_per_shard, _MOST_SLICES)
    samples_per_shard = min(_SAMPLES_PER_SLICE, int(_MOST_SAMPLES / n_shards))

    def sample_windows(block: int, positions: bytes, word_ids: list[bytes]) -> Columns:
        encoded = _EncodedBlock(positions, word_ids)
        windows = encoded.windows(order)
        sample_mask = (
            np.random.default_rng(block).random(len(windows[0]))
            < samples_per_shard * n_shards / n_windows
        )
        return {
            "window": np.stack(
                [encoded.ids[column[sample_mask]] for column in windows], 1
            ).tolist()
        }

    samples = map_rows(encoded_df, sample_windows, "window array<bigint>").toArrow()[
        "window"
    ]
    samples = samples.combine_chunks().flatten().to_numpy().reshape(-1, order)
    sorted_samples = samples[np.lexsort(samples.T[::-1])]
    return np.unique(sorted_samples[::samples_per_shard], axis=0)[1:]


def _count_slices(
    encoded_df: DataFrame, order: int, bounds: Broadcast[np.ndarray]
) -> DataFrame:
    """Count the occurrences of each window per shard, with the statistics needed for cross-shard aggregation."""

    def count_block(block: int, positions: bytes, word_ids: list[bytes]) -> Columns:
        windows, counts = _EncodedBlock(positions, word_ids).distinct_windows(order)
        payloads = {
            shard: _pack_sorted(windows, part, counts)
            for shard, part in _partition_by_range(windows, bounds.value)
        }
        return blocks.build_requests(block, payloads)

    def merge_counts(shard: int, requests: list[bytes]) -> Columns:
        (*windows, counts), _ = _unpack_sorted(requests, order)
        windows, inverse_indices = _deduplicate_windows(windows)
        counts = arrays.sum_by(inverse_indices, counts, len(windows[0]))
        # Include the path to the next shard's first window, since lookups for those contexts may be routed here.
        has_next = shard < len(bounds.value)
        if has_next:
            windows = [
                np.append(column, word)
                for column, word in zip(windows, bounds.value[shard])
            ]
            counts = np.append(counts, 0)
        packed = _pack_sorted(windows, slice(None), counts)
        return {
            "shard": [shard],
            "windows": [packed],
            **_slice_summary(windows, counts, has_next),
        }

    requests_df = blocks.group_by_shard(
        map_rows(encoded_df, count_block, blocks.MESSAGES_SCHEMA), len(bounds.value) + 1
    )
    return map_rows(requests_df.drop("senders"), merge_counts, _COUNTED_SLICES_SCHEMA)


def _slice_summary(
    windows: Sequence[np.ndarray], counts: np.ndarray, has_next: bool
) -> Columns:
    """Return partial totals for each level's first and last node, and count-of-counts for the nodes in between."""
    levels = ngram_trie.build_trie_levels(windows, counts)
    boundary_stats = {}
    for depth, node, prefix in _boundary_nodes(windows):
        # The last child of the last node is counted by the next shard.
        fanout = max(int(levels[depth].fanouts[node]) - (has_next and node == -1), 0)
        boundary_stats[prefix] = {
            "prefix": prefix,
            "count": int(levels[depth].counts[node]),
            "fanout": fanout,
        }
    interior_counts = [level.counts[1:-1] for level in levels]
    return {
        "n_ngrams": [[len(counts) for counts in interior_counts]],
        "seen_once": [[int((counts == 1).sum()) for counts in interior_counts]],
        "seen_twice": [[int((counts == 2).sum()) for counts in interior_counts]],
        "edges": [list(boundary_stats.values())],
    }


def _boundary_nodes(
    windows: Sequence[np.ndarray],
) -> Iterator[tuple[int, int, tuple[int, ...]]]:
    for node in (0, -1):
        for depth in range(len(windows)):
            yield depth, node, tuple(
                int(column[node]) for column in windows[: depth + 1]
            )


def _write_slices(
    counts_df: DataFrame, order: int, folder: str
) -> tuple[list[float], list[int], int]:
    """Write the trie shards. Return the discount and number of n-grams per order from 2 up, and the bytes written."""
    # At most 2 * order small rows per shard are collected and broadcast.
    boundary_rows = (
        counts_df.select(inline("edges"))
        .groupBy("prefix")
        .agg(F.sum("count"), F.sum("fanout"))
        .collect()
    )
    boundary_totals = {
        tuple(prefix): (count, fanout) for prefix, count, fanout in boundary_rows
    }
    interior_rows = counts_df.select("n_ngrams", "seen_once", "seen_twice").collect()
    discounts, n_ngrams = [], []
    for depth in range(1, order):
        boundary_counts = [
            count
            for prefix, (count, _) in boundary_totals.items()
            if len(prefix) == depth + 1
        ]
        n_singletons = boundary_counts.count(1) + sum(
            row.seen_once[depth] for row in interior_rows
        )
        n_doubletons = boundary_counts.count(2) + sum(
            row.seen_twice[depth] for row in interior_rows
        )
        # Ney's leave-one-out estimate, with a pseudo-count that keeps it strictly between 0 and 1.
        discounts.append((n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2))
        n_ngrams.append(
            len(boundary_counts) + sum(row.n_ngrams[depth] for row in interior_rows)
        )
    broadcast_totals = counts_df.sparkSession.sparkContext.broadcast(boundary_totals)

    def write_shard(shard: int, windows: bytes) -> Columns:
        (*columns, counts), _ = _unpack_sorted([windows], order)
        levels = ngram_trie.build_trie_levels(columns, counts)
        for depth, node, prefix in _boundary_nodes(columns):
            levels[depth].counts[node], levels[depth].fanouts[node] = (
                broadcast_totals.value[prefix]
            )
        return {
            "size": [
                ngram_trie.write_trie(_slice_path(folder, shard), levels, discounts)
            ]
        }

    sizes_df = map_rows(
        counts_df.select("shard", "windows"), write_shard, "size bigint"
    )
    return discounts, n_ngrams, sizes_df.agg(zeroifnull(F.sum("size"))).first()[0]


def _vocabulary_path(folder: str, shard: int) -> str:
    return f"{folder}/words/shard-{shard:07}.arrow"


def _slice_path(folder: str, shard: int) -> str:
    return f"{folder}/trie/slice-{shard:07}.arrow"


def _deduplicate_windows(
    windows: Sequence[np.ndarray],
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sorted distinct windows and the inverse indices that map each input window to them."""
    unique_indices, inverse_indices = arrays.rank_rows(windows)
    return [column[unique_indices] for column in windows], inverse_indices


def _partition_by_range(
    windows: Sequence[np.ndarray], bounds: np.ndarray
) -> Iterator[tuple[int, slice]]:
    """Range-partition sorted windows into (shard, row slice) pairs, skipping empty partitions."""
    # Big-endian encoding makes byte string comparison match the lexicographic order of the rows.
    bytes_dtype = f"S{8 * len(windows)}"
    rows = np.stack(windows, 1, dtype=">i8").view(bytes_dtype).ravel()
    offsets = np.concatenate(
        [
            [0],
            np.searchsorted(rows, bounds.astype(">i8").view(bytes_dtype).ravel()),
            [len(rows)],
        ]
    )
    return (
        (int(shard), slice(offsets[shard], offsets[shard + 1]))
        for shard in np.flatnonzero(np.diff(offsets))
    )


def _pack_sorted(
    windows: Sequence[np.ndarray], part: slice, *extra_columns: np.ndarray
) -> bytes:
    """Pack a slice of sorted windows, delta-encoding each word ID whose prefix matches the previous row's."""
    columns = [column[part] for column in windows]
    deltas = [np.diff(columns[0], prepend=0)]
    for depth, column in enumerate(columns[1:], start=1):
        deltas.append(
            np.where(
                arrays.run_starts(*columns[:depth]), column, np.diff(column, prepend=0)
            )
        )
    return arrays.pack(*deltas, *(extra_column[part] for extra_column in extra_columns))


def _unpack_sorted(
    packed: Sequence[bytes], order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Decode :func:`_pack_sorted` payloads into columns and offsets, like :func:`arrays.unpack_all`."""
    columns, offsets = arrays.unpack_all(packed)
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[offsets[:-1]] = True
    for depth, deltas in enumerate(columns[:order]):
        prefix_sums = np.cumsum(deltas)
        columns[depth] = prefix_sums - np.maximum.accumulate(
            np.where(is_run_start, prefix_sums - deltas, 0)
        )
        is_run_start |= deltas > 0
    return columns, offsets
