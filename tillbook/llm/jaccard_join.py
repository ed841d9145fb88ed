"""Exact, size-aware Jaccard similarity self-join on word shingles.

Applies the size-aware join of Deng, Tao and Li ("Overlap Set Similarity Joins with Theoretical Guarantees") to set
prefixes. With shingles sorted by ascending frequency, the prefixes of two similar sets share at least two shingles.
**Light** (small) sets generate candidates by enumerating the shingle pairs in their prefixes, at a cost quadratic in
their size. **Heavy** (large) sets scan the posting lists of their prefix shingles and count matches, at a cost linear
in the lengths of those lists. The size boundary between the two is chosen to minimise the total cost. Every candidate
is then verified exactly.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    log2,
    min_by,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from tillbook.llm import arrays, blocks
from tillbook.llm.columns import broadcast_if_small
from tillbook.llm.tasks import Columns, map_rows
from tillbook.operators.components import connected_components
from tillbook.operators.relational import pushdown_barrier, join_skewed_summary
from tillbook.sources.folders import materialize, materialize_result

_SIZE_CLASSES_PER_DOUBLING = 4
# Cost of creating, shuffling and sorting one posting, relative to comparing two postings.
_ENTRY_COST = 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and tuning options for the Jaccard join.

    Two documents match when their sets of ``width``-word shingles satisfy 100 * intersection >= ``percent`` * union.

    The other fields only affect performance. ``boundary`` overrides the cost-based maximum size of a light set,
    posting lists longer than ``crowd`` are pre-clustered, and ``keys_per_shard`` and ``block_bytes`` limit the memory
    used per task.
    """

    width: int = 5
    percent: int = 75
    boundary: int | None = None
    crowd: int = 8
    keys_per_shard: int = 2_000_000
    block_bytes: int = blocks.BLOCK_BYTES

    def __post_init__(self) -> None:
        if self.width < 1 or not 50 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the similarity must be above 50 and at most 100"
            )


def find_similar_components(
    docs_df: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return (``doc_id``, ``n_shingles``, ``component_id``) for each (``doc_id``, ``text``) row.

    ``component_id`` is the smallest ``doc_id`` in the document's connected component of the similarity graph. Words
    are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than the shingle width forms a single
    shingle; a text that is null or has no words has no shingles and matches nothing. Rows with the same id form one
    node with all of their edges, and rows with a null id have no edges and no component. Other columns are ignored.

    Exact duplicates are merged first, and each member of a large near-duplicate cluster is compared with the cluster's
    most central document. Pairs already connected this way are never generated, so such a cluster has linear cost.
    """

    def compute_components() -> DataFrame:
        shingled_df = _build_shingle_sets(docs_df, similarity)
        sets_df = _deduplicate_sets(shingled_df)
        postings_df = _build_prefix_postings(sets_df, similarity)
        hub_pairs_df = postings_df.where(col("length") > similarity.crowd).selectExpr(
            "id AS one", "hub AS other"
        )
        groups_df = connected_components(
            _verified(hub_pairs_df.distinct(), sets_df, similarity), "one", "other"
        )
        grouped_postings_df = postings_df.join(
            groups_df.toDF("id", "group"), "id", "left"
        )
        grouped_postings_df = grouped_postings_df.withColumn(
            "group", coalesce("group", "id")
        )
        verified_pairs_df = _verified(
            _find_candidate_pairs(grouped_postings_df, similarity), sets_df, similarity
        )

        edges_df = groups_df.union(verified_pairs_df.select("one", "other")).union(
            _find_exact_duplicates(shingled_df, sets_df)
        )
        components_df = connected_components(edges_df, "node", "component").toDF(
            "doc_id", "component_id"
        )
        labelled_df = shingled_df.join(components_df, "doc_id", "left")
        return labelled_df.selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(component_id, doc_id) AS component_id",
        )

    return materialize_result(docs_df.sparkSession, compute_components)


def drop_near_duplicates(
    docs_df: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component from :func:`find_similar_components`.

    All columns are preserved. Rows with the same id count as one document, and the row whose text sorts first is kept.
    Documents with a null id or no words belong to no cluster and are always kept. The text is shuffled only if there
    are too many ids to drop for a broadcast join.
    """
    members_df = (
        find_similar_components(docs_df, similarity)
        .where("n_shingles > 0")
        .groupBy("doc_id", "component_id")
        .count()
    )
    duplicate_ids_df = materialize(
        members_df.where(
            "doc_id <> component_id OR (count > 1 AND doc_id IS NOT NULL)"
        ).drop("count")
    )
    rows_df = docs_df.select("doc_id", struct("*").alias("row"))
    deduplicated_df = rows_df.join(
        broadcast_if_small(duplicate_ids_df), "doc_id", "left_anti"
    )
    repeated_canonical_ids_df = duplicate_ids_df.where("doc_id = component_id")
    if not repeated_canonical_ids_df.isEmpty():
        deduplicated_df = deduplicated_df.union(
            rows_df.join(repeated_canonical_ids_df, "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(min_by("row", "row.text"))
        )
    return deduplicated_df.select("row.*")


def find_similar_pairs(
    docs_df: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the documents whose sets are exact duplicates.

    The first DataFrame has (``one``, ``other``, ``intersection``, ``union``), with each set identified by its smallest
    ``doc_id``. The second has (``doc_id``, ``copy_of``). Unlike :func:`find_similar_components`, the output grows
    quadratically with the size of a near-duplicate cluster.
    """
    shingled_df = _build_shingle_sets(docs_df, similarity)
    sets_df = _deduplicate_sets(shingled_df)
    candidates_df = _find_candidate_pairs(
        _build_prefix_postings(sets_df, similarity).withColumn("group", col("id")),
        similarity,
    )
    return _verified(candidates_df, sets_df, similarity), _find_exact_duplicates(
        shingled_df, sets_df
    )


def choose_size_boundary(size_classes: Sequence[tuple[int, float, float]]) -> int:
    """Return the maximum light set size that minimises the total cost; 0 means all sets are heavy.

    Each size class is a tuple of (maximum size, cost if light, cost if heavy).
    """
    sorted_classes = sorted(size_classes)
    extra_costs = accumulate(
        (light_cost - heavy_cost for _, light_cost, heavy_cost in sorted_classes),
        initial=0,
    )
    return min(zip(extra_costs, [0, *(size for size, _, _ in sorted_classes)]))[1]


class _BlockShingleSets:
    """Shingle sets for one block, stored as sorted distinct ``hashes`` and (``docs``, ``shingles``) index pairs."""

    def __init__(self, positions: bytes, dictionary: bytes, width: int) -> None:
        n_tokens, token_ids = blocks.read_positions(positions)
        word_hashes = arrays.hash_strings(blocks.read_dictionaries([dictionary])[0])[
            token_ids
        ]
        n_words = n_tokens - 1
        n_windows = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
        starts = arrays.concat_ranges(
            arrays.lengths_to_offsets(n_tokens)[:-1], n_windows
        )
        ends = starts + np.repeat(np.minimum(n_words, width), n_windows)
        hashes = arrays.RollingHash(len(token_ids)).of(word_hashes, starts, ends)
        unique_indices, shingle_ids = arrays.rank(hashes)
        pairs = np.sort(
            np.repeat(np.arange(len(n_words)) << 32, n_windows) | shingle_ids
        )
        pairs = pairs[arrays.run_starts(pairs)]
        self.hashes = hashes[unique_indices]
        self.docs = pairs >> 32
        self.shingles = pairs & (2**32 - 1)


def _build_shingle_sets(docs_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return (``doc_id``, ``size``, ``digest``, ``shared``) for each document.

    A shingle unique to one document cannot be in any intersection, so ``shared`` lists only the others, by ascending
    frequency. It is empty if there are too few to reach the similarity threshold, which is true of most documents.
    """

    def compute_shingle_sets() -> DataFrame:
        corpus = blocks.write_blocks(
            docs_df, blocks.words_and_end, similarity.block_bytes
        )
        n_shards = blocks.shard_count(corpus.n_tokens, similarity.keys_per_shard)
        # Count shingles in buckets keyed by the leading hash bits. An occasional collision only overestimates a
        # frequency, which is harmless: the filters are correct for any ordering that is consistent across sets.
        unused_bits = max(64 - corpus.n_tokens.bit_length() - 7, 1)

        def build_count_requests(
            block: int, positions: bytes, dictionary: bytes
        ) -> Columns:
            sets = _BlockShingleSets(positions, dictionary, similarity.width)
            buckets = (sets.hashes >> unused_bits).astype(np.int64)
            counts = np.bincount(sets.shingles)
            shard_slices = blocks.shard_slices(sets.hashes, n_shards)
            payloads = {
                shard: arrays.pack(
                    np.diff(buckets[shard_slice], prepend=0), counts[shard_slice]
                )
                for shard, shard_slice in shard_slices
            }
            return blocks.build_requests(block, payloads)

        def summarise_block(
            doc_ids: list[int | None],
            positions: bytes,
            dictionary: bytes,
            counts: list[bytes],
        ) -> Columns:
            frequencies = (
                arrays.unpack_all(counts)[0][0] if counts else np.zeros(0, np.int64)
            )
            sets = _BlockShingleSets(positions, dictionary, similarity.width)
            return {
                "doc_id": doc_ids,
                **_summarise_sets(sets, len(doc_ids), frequencies, similarity.percent),
            }

        requests_df = map_rows(
            corpus.rows.drop("doc_ids"), build_count_requests, blocks.MESSAGES_SCHEMA
        )
        replies_df = map_rows(
            blocks.group_by_shard(requests_df, n_shards),
            _count_cells,
            blocks.MESSAGES_SCHEMA,
        )
        blocks_with_counts_df = blocks.with_replies(
            corpus.rows, replies_df, "counts"
        ).drop("block")
        return map_rows(
            blocks_with_counts_df,
            summarise_block,
            "doc_id bigint, size bigint, digest binary, shared array<bigint>",
        )

    return materialize_result(docs_df.sparkSession, compute_shingle_sets)


def _count_cells(shard: int, senders: list[int], requests: list[bytes]) -> Columns:
    (deltas, counts), offsets = arrays.unpack_all(requests)
    prefix_sums = arrays.lengths_to_offsets(deltas)
    unique_indices, bucket_ids = arrays.rank(
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    )
    totals = arrays.sum_by(bucket_ids, counts, len(unique_indices))[bucket_ids]
    return blocks.build_replies(
        shard,
        senders,
        offsets,
        lambda request_slice: arrays.pack(totals[request_slice]),
    )


def _summarise_sets(
    sets: _BlockShingleSets, n_docs: int, frequencies: np.ndarray, percent: int
) -> Columns:
    sizes = np.bincount(sets.docs, minlength=n_docs)
    offsets = arrays.lengths_to_offsets(sizes)
    hashes = sets.hashes[sets.shingles]
    digest_halves = [
        np.diff(arrays.lengths_to_offsets(values, np.uint64)[offsets])
        for values in (hashes, arrays.splitmix64(hashes))
    ]
    digests = arrays.strings_from_buffers(
        np.full(n_docs, 16), np.stack(digest_halves, 1).view(np.uint8)
    )

    doc_frequency = frequencies[sets.shingles]
    n_shared = np.bincount(sets.docs[doc_frequency > 1], minlength=n_docs)
    n_shared[100 * n_shared < percent * sizes] = 0
    shared_indices = np.flatnonzero((doc_frequency > 1) & (n_shared[sets.docs] > 0))
    # The sort is stable, so shingles with equal frequency stay in hash order.
    shared_indices = shared_indices[
        np.lexsort((doc_frequency[shared_indices], sets.docs[shared_indices]))
    ]
    return {
        "size": sizes,
        "digest": digests,
        "shared": arrays.to_list_array(n_shared, hashes[shared_indices].view(np.int64)),
    }


def _filter_linkable(shingled_df: DataFrame) -> DataFrame:
    return shingled_df.where("doc_id IS NOT NULL AND size(shared) > 0")


def _deduplicate_sets(shingled_df: DataFrame) -> DataFrame:
    """Return one row per distinct set that could have a match, using its smallest ``doc_id`` as ``id``."""
    set_columns = [any_value(column).alias(column) for column in ("size", "shared")]
    return materialize(
        _filter_linkable(shingled_df)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("id"), *set_columns)
    )


def _find_exact_duplicates(shingled_df: DataFrame, sets: DataFrame) -> DataFrame:
    matched_df = shingled_df.select("digest", "doc_id").join(
        sets.select("digest", "id"), "digest"
    )
    return matched_df.where("doc_id <> id").selectExpr("doc_id", "id AS copy_of")


def _build_prefix_postings(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build (``key``, ``id``, ``size``) postings for shingles that appear in at least two prefixes.

    ``room`` is the number of shingles remaining in the set, including this one. Each row also has its posting list's
    ``length`` and ``hub``: the set with the fewest rarer shingles, which is the most likely to match the others. A
    posting is pruned if too few shingles remain to match even the smallest set in its list.
    """
    min_overlap = expr(f"(size * {similarity.percent} + 99) div 100")
    prefix = F.slice("shared", 1, (F.size("shared") - min_overlap + 2).cast("int"))
    postings_df = sets.select(
        "id", "size", F.size("shared").alias("n_shared"), posexplode(prefix)
    )
    postings_df = postings_df.selectExpr(
        "col AS key", "id", "size", "n_shared - pos AS room"
    )
    stats_exprs = (
        "count(*) AS length",
        "min_by(id, (size - room, id)) AS hub",
        "min(size) AS smallest",
    )
    with_stats_df = join_skewed_summary(
        postings_df,
        postings_df.groupBy("key").agg(*map(expr, stats_exprs)).where("length > 1"),
        "key",
    )
    return materialize(
        with_stats_df.where(
            _meets_threshold(col("room") + 1, similarity, "size", "smallest")
        ).drop("smallest")
    )


def _find_candidate_pairs(
    postings_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the (``one``, ``other``) pairs from different groups whose prefixes share at least two shingles."""
    multi_group_df = materialize(
        _filter_multi_group_postings(
            postings_df.select("key", "id", "size", "room", "group")
        )
    )
    boundary = (
        choose_size_boundary(_estimate_costs_by_size(multi_group_df))
        if similarity.boundary is None
        else similarity.boundary
    )

    light_pairs_df = _self_join_postings(
        _filter_multi_group_postings(
            _build_shingle_pair_postings(multi_group_df.where(col("size") <= boundary))
        ),
        similarity,
    )
    # Include light sets just below the boundary, since they can still match a heavy set.
    shingle_matches_df = _self_join_postings(
        multi_group_df.where(100 * col("size") > similarity.percent * boundary),
        similarity,
    )
    heavy_pairs_df = (
        shingle_matches_df.where(col("larger") > boundary)
        .groupBy("one", "other")
        .count()
        .where("count >= 2")
    )
    return (
        light_pairs_df.select("one", "other")
        .distinct()
        .union(heavy_pairs_df.select("one", "other"))
    )


def _filter_multi_group_postings(postings_df: DataFrame) -> DataFrame:
    """Keep the postings whose posting list spans multiple groups.

    Adds ``scans``, the number of postings each one is compared with, and ``outsider``, which is true for postings
    outside their list's largest group.
    """
    group_counts_by_key = postings_df.groupBy("key", "group").count().groupBy("key")
    list_stats_df = group_counts_by_key.agg(
        F.sum("count").alias("length"), F.max(struct("count", "group")).alias("largest")
    )
    multi_group_df = join_skewed_summary(
        postings_df, list_stats_df.where("length > largest.count"), "key"
    )
    return multi_group_df.selectExpr(
        *postings_df.columns,
        "group <> largest.group AS outsider",
        "length - if(group = largest.group, largest.count, 1) AS scans",
    )


def _estimate_costs_by_size(postings_df: DataFrame) -> list[tuple[int, float, float]]:
    """Estimate the cost of the light and heavy strategies for each of a few dozen size classes.

    In both strategies a set generates postings, and each posting scans a list. List lengths are known for single
    shingles. For shingle pairs they are estimated from one sample per set: its minimum and maximum hash, a pair that
    similar sets tend to share.
    """
    set_stats_df = postings_df.groupBy("id", "size", "group").agg(
        expr("double(count(*)) * (count(*) - 1) / 2 AS subsets"),
        expr(f"sum(double({_ENTRY_COST} + scans)) AS heavy"),
        xxhash64(F.min("key"), F.max("key")).alias("key"),
    )
    sampled_costs_df = _filter_multi_group_postings(
        set_stats_df.where("subsets > 0")
    ).selectExpr("size", "subsets * scans AS light", "0D AS heavy")
    costs_df = sampled_costs_df.union(
        set_stats_df.select("size", col("subsets") * _ENTRY_COST, "heavy")
    )
    costs_by_size_class = costs_df.groupBy(
        ceil(log2("size") * _SIZE_CLASSES_PER_DOUBLING).alias("size_class")
    )
    return [
        row[1:]
        for row in costs_by_size_class.agg(
            F.max("size"), F.sum("light"), F.sum("heavy")
        ).collect()
    ]


def _build_shingle_pair_postings(postings_df: DataFrame) -> DataFrame:
    """Build postings keyed by pairs of prefix shingles, taking ``room`` from the later shingle."""
    prefix = sort_array(collect_list(struct("room", "key")))
    prefixes_df = postings_df.groupBy("id", "size", "group").agg(prefix.alias("prefix"))
    exploded_df = prefixes_df.select(
        "id",
        "size",
        "group",
        "prefix",
        posexplode("prefix").alias("n_later", "earlier"),
    )
    shingle_pairs_df = exploded_df.withColumn(
        "later", explode(F.slice("prefix", 1, col("n_later")))
    )
    return shingle_pairs_df.selectExpr(
        "xxhash64(earlier.key, later.key) AS key",
        "id",
        "size",
        "later.room AS room",
        "group",
    )


def _self_join_postings(
    postings_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Self-join postings on ``key``, keeping cross-group pairs that pass the size and positional filters."""
    min_size = least("a.size", "b.size")
    max_size = greatest("a.size", "b.size")
    # Upper bound on the overlap, assuming this is the first or second shingle the two sets share.
    max_overlap = least(min_size, least("a.room", "b.room") + 1)
    join_condition = expr(
        "a.key = b.key AND a.group <> b.group AND (NOT b.outsider OR a.id < b.id)"
    )
    pairs_df = (
        postings_df.where("outsider")
        .alias("a")
        .join(
            postings_df.alias("b"),
            join_condition & _meets_threshold(max_overlap, similarity),
        )
    )
    return pairs_df.select(
        least("a.id", "b.id"), greatest("a.id", "b.id"), max_size
    ).toDF("one", "other", "larger")


def _meets_threshold(
    overlap: Column,
    similarity: SimilarityConfig,
    size: str = "a.size",
    other_size: str = "b.size",
) -> Column:
    """Check whether two sets with the given sizes and ``overlap`` meet the Jaccard threshold."""
    return 100 * overlap >= similarity.percent * (col(size) + col(other_size) - overlap)


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs that meet the Jaccard threshold, with their ``intersection`` and ``union`` sizes."""
    joined_df = pairs.where("one <> other").join(sets.alias("a"), expr("one = a.id"))
    joined_df = joined_df.join(sets.alias("b"), expr("other = b.id"))
    intersection = pushdown_barrier(
        F.size(array_intersect("a.shared", "b.shared")).cast("bigint")
    )
    matched_df = joined_df.withColumn("intersection", intersection).where(
        _meets_threshold(col("intersection"), similarity)
    )
    return matched_df.selectExpr(
        "one", "other", "intersection", "a.size + b.size - intersection AS `union`"
    )
