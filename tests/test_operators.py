"""Tests comparing the generic operators to brute-force results on skewed, multi-partition data."""

import random
import statistics
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import desc, expr

from tests.support import collect_sorted_rows
from tillbook.operators import itemsets
from tillbook.operators.components import connected_components
from tillbook.operators.relational import latest_per_key, upsert_by_key
from tillbook.operators.running import as_of_join, exact_median, with_running_aggregates

pytestmark = pytest.mark.usefixtures("spread_out")


def create_bigint_df(spark, columns, rows):
    names = columns.split()
    return spark.createDataFrame(
        pa.table([pa.array(values, pa.int64()) for values in zip(*rows)], names)
    )


def test_latest_per_key_preserves_nulls_in_latest_row(spark):
    df = create_bigint_df(spark, "key seq value", [(1, 1, 5), (1, 2, None), (2, 1, 7)])
    assert collect_sorted_rows(latest_per_key(df, ["key"], ["seq"])) == [
        (1, 2, None),
        (2, 1, 7),
    ]


def test_upsert_inserts_updates_and_keeps_unmatched_rows(spark):
    target_df = create_bigint_df(spark, "key value", [(1, 5), (2, 6)])
    updates_df = create_bigint_df(spark, "key value", [(2, None), (3, 8)])
    upserted_df = upsert_by_key(target_df, updates_df, ["key"])
    assert (
        collect_sorted_rows(upserted_df)
        == collect_sorted_rows(upsert_by_key(upserted_df, updates_df, ["key"]))
        == [(1, 5), (2, None), (3, 8)]
    )


@pytest.mark.parametrize("group_by", [["key"], []])
def test_running_aggregates_accumulate_across_partitions(spark, group_by):
    rng = random.Random(3)
    rows = [
        (
            i,
            rng.choice([None, 5, 5, 5, rng.randrange(30)]),
            rng.choice([None, *range(-9, 9)]),
        )
        for i in range(400)
    ]
    result_df = with_running_aggregates(
        create_bigint_df(spark, "id key value", rows),
        group_by=group_by,
        order_by=[desc("id")],
        sum_before={"sum": "value"},
        max_before={"max": "value"},
        group_sum={"total": "value"},
    )

    def compute_expected(row_id, key):
        group = {
            i: value
            for i, row_key, value in rows
            if value is not None and (row_key == key or not group_by)
        }
        preceding = [value for i, value in group.items() if i > row_id]
        return (
            sum(preceding),
            max(preceding, default=None),
            sum(group.values()) if group else None,
        )

    assert collect_sorted_rows(result_df) == [
        (*row, *compute_expected(*row[:2])) for row in rows
    ]


def test_exact_median(spark):
    rng = random.Random(4)
    groups = {
        0: [rng.randrange(10**6) for _ in range(500)],
        1: [7],
        2: [1, 2],
        3: [1, 1, 1, 9],
        4: [1, 1, 4, 4],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians_df = exact_median(
        create_bigint_df(spark, "key value", [*rows, (5, None)]), ["key"], "value"
    )
    assert collect_sorted_rows(medians_df) == [
        (key, statistics.median(values)) for key, values in groups.items()
    ]


def test_as_of_join_with_skewed_event_times(spark):
    history = [(10, 100), (20, None), (50, 500)]
    events = list(enumerate([5, 10, 19, 20, 70, *[50] * 100]))
    input_dfs = create_bigint_df(spark, "id at", events), create_bigint_df(
        spark, "since value", history
    )
    joined_df = as_of_join(*input_dfs, event_time="at", event_id="id", since="since")
    expected_states = [
        max((state for state in history if state[0] <= ts), default=(None, None))
        for _, ts in events
    ]
    assert collect_sorted_rows(joined_df) == [
        (*event, *state) for event, state in zip(events, expected_states)
    ]


def test_connected_components_on_long_chains_stars_and_cycles(spark):
    shuffled = random.Random(5).sample(range(100, 160), 60)
    components = [
        list(range(-20, 20)),
        shuffled,
        list(range(200, 300)),
        [400, 401, 402],
    ]
    edges = [
        *zip(components[0], components[0][1:]),
        *zip(shuffled, shuffled[1:]),
        *((299, leaf) for leaf in components[2]),
        *[(400, 401), (401, 402), (402, 400), (401, 400), (500, 500)],
    ]
    expected = sorted(
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    )
    assert (
        collect_sorted_rows(
            connected_components(create_bigint_df(spark, "a b", edges), "a", "b")
        )
        == expected
    )


def random_baskets(seed):
    rng = random.Random(seed)
    baskets = [
        rng.choices(range(14), k=rng.choice([1, 2, 3, 4, 9, 16])) for _ in range(40)
    ]
    return baskets, [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]


def count_frequent_itemsets(baskets, sizes, min_baskets):
    counts = Counter(
        itemset
        for items in baskets
        for size in sizes
        for itemset in combinations(sorted(set(items)), size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_baskets}


@pytest.mark.parametrize(("wide", "min_baskets"), [(100, 3), (4, 1), (4, 3), (0, 6)])
def test_pair_counts_are_exact_for_any_wide_basket_threshold(
    spark, monkeypatch, wide, min_baskets
):
    monkeypatch.setattr(itemsets, "WIDE_BASKET", wide)
    monkeypatch.setattr(itemsets, "_TILE", 3)
    baskets, rows = random_baskets(min_baskets)
    item_counts = count_frequent_itemsets(baskets, [1], 1)
    pair_counts = count_frequent_itemsets(baskets, [2], min_baskets)

    result_df = itemsets.frequent_pairs(
        create_bigint_df(spark, "basket item", rows), min_baskets
    )
    assert collect_sorted_rows(
        result_df, "item", "partner", "baskets", "item_baskets", "partner_baskets"
    ) == sorted(
        (a, b, count, item_counts[a,], item_counts[b,])
        for (a, b), count in pair_counts.items()
    )


def test_itemsets_are_exact_with_wide_baskets(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "WIDE_BASKET", 3)
    baskets, rows = random_baskets(7)
    expected = count_frequent_itemsets(baskets, [2, 3, 4], 4)
    assert max(map(len, expected)) == 4

    result_df = itemsets.frequent_itemsets(
        create_bigint_df(spark, "basket item", rows), min_baskets=4, max_size=4
    )
    assert collect_sorted_rows(result_df) == sorted(
        (list(items), count) for items, count in expected.items()
    )


def test_frequent_pairs_avoids_quadratic_blowup_on_large_baskets(spark):
    # Two baskets contain all 100,000 items (10 billion pairs). Each item shares a third basket with an adjacent item.
    items_df = spark.range(100_000).toDF("item")
    basket_items_df = items_df.selectExpr(
        "item", "explode(array(-1, -2, item div 2)) AS basket"
    )
    pairs_df = itemsets.frequent_pairs(basket_items_df, min_baskets=3)
    assert collect_sorted_rows(
        pairs_df.groupBy(expr("partner - item"), "baskets").count()
    ) == [(1, 3, 50_000)]
