"""Test the ML models for holdout accuracy, data leakage and valid output on sparse data."""

import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, spark_partition_id, when

from tests.support import create_df, collect_sorted_rows, run_sql, write_data_dir
from tillbook.learning import queries, recommendations
from tillbook.learning.queries import TRAINING_CUTOFF
from tillbook.models.plain_sql import ORDER_FACT_SQL
from tillbook.schemas import MARKETING_SPEND, ORDER_ITEMS, ORDERS, PRODUCTS
from tillbook.sources.tables import read_table, table_path

BUYERS_AT_CUTOFF = f"""
SELECT customer_id, count(*) FILTER (age > 0) AS orders_before, min(age) FILTER (age > 0) AS recency_days,
       bool_or(age BETWEEN -89 AND 0) AS ordered_again,
       coalesce(sum(order_total_ngn) FILTER (age BETWEEN 1 AND 90), 0) AS previous_value_ngn,
       coalesce(sum(order_total_ngn) FILTER (age BETWEEN -89 AND 0), 0) AS actual_value_ngn
FROM (SELECT *, DATE '{TRAINING_CUTOFF}' - order_date::DATE AS age FROM ({ORDER_FACT_SQL}))
GROUP BY 1 HAVING orders_before > 0 ORDER BY 1"""


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def assert_buyer_features_match(result_df, data_dir):
    columns = result_df.columns[:-1]
    assert collect_sorted_rows(result_df, *columns) == [
        tuple(row.values())
        for row in run_sql(data_dir, BUYERS_AT_CUTOFF).select(columns).to_pylist()
    ]


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def mean_absolute_error(predicted, actual) -> float:
    return np.abs(np.asarray(predicted, float) - np.asarray(actual, float)).mean()


def write_modified_copy(spark, data_dir, output_dir, transforms):
    for source in (ORDERS, ORDER_ITEMS, PRODUCTS, MARKETING_SPEND):
        source_df = read_table(spark, data_dir, source)
        transforms.get(source, lambda df: df)(source_df).repartition(3).write.parquet(
            table_path(str(output_dir), source)
        )
    return str(output_dir)


def test_clusters_converge_with_lower_inertia_than_value_quartiles(spark, usual_shop):
    buyers = table(queries.rfm_customer_clusters(spark, usual_shop)).sort_values(
        ["monetary_value_ngn", "customer_id"]
    )
    rfm = (
        buyers[["recency_days", "frequency", "monetary_value_ngn"]]
        .to_numpy(float)
        .clip(0)
    )
    features = np.column_stack([rfm[:, 0], np.log1p(rfm[:, 1:])])
    features = (features - features.mean(0)) / features.std(0)

    def squared_distances(labels):
        return (
            (
                features[:, None]
                - np.array([features[labels == k].mean(0) for k in range(4)])
            )
            ** 2
        ).sum(2)

    labels = buyers.cluster_id.to_numpy()
    indices = np.arange(len(features))
    quartiles = indices * 4 // len(features)
    assert set(labels) == {0, 1, 2, 3}
    assert (squared_distances(labels).argmin(1) == labels).mean() >= 0.95
    assert (
        squared_distances(labels)[indices, labels].sum()
        < squared_distances(quartiles)[indices, quartiles].sum()
    )


def test_repeat_purchase_model_beats_recency_and_constant_baselines(spark, usual_shop):
    result_df = queries.repeat_purchase_model(spark, usual_shop)
    assert_buyer_features_match(result_df, usual_shop)
    buyers = table(result_df)
    labels = buyers.ordered_again
    assert buyers.probability.between(0, 1).all()
    assert area_under_curve(buyers.probability, labels) > area_under_curve(
        -buyers.recency_days, labels
    )
    assert ((buyers.probability - labels) ** 2).mean() <= 0.85 * labels.var(ddof=0)


@pytest.mark.parametrize("giant_buyer", [False, True])
def test_value_forecast_beats_previous_quarter_baseline(
    spark, usual_shop, tmp_path, giant_buyer
):
    skew_transforms = {
        ORDERS: lambda df: df.withColumn(
            "customer_id", expr("if(order_id % 3 = 0, -1, customer_id)")
        )
    }
    data_dir = (
        write_modified_copy(spark, usual_shop, tmp_path, skew_transforms)
        if giant_buyer
        else usual_shop
    )
    result_df = queries.customer_value_forecast(spark, data_dir)
    assert_buyer_features_match(result_df, data_dir)
    buyers = table(result_df).astype(float)
    assert (buyers.predicted_value_ngn >= 0).all()
    actual = buyers.actual_value_ngn
    assert mean_absolute_error(
        buyers.predicted_value_ngn, actual
    ) < mean_absolute_error(buyers.previous_value_ngn, actual)
    assert buyers.predicted_value_ngn.sum() == pytest.approx(actual.sum(), rel=0.25)


@pytest.mark.parametrize("giant_order", [None, "2026-06-10", "2026-09-30"])
@pytest.mark.parametrize(
    ("shop", "error_ratio"), [("usual_shop", 1.5), ("large_shop", 0.8)]
)
def test_revenue_forecast_error_is_bounded_relative_to_trailing_mean(
    spark, request, tmp_path, shop, error_ratio, giant_order
):
    baseline_dir = data_dir = request.getfixturevalue(shop)
    if giant_order:
        outlier_df = create_df(spark, ORDERS, [(-1, 1, giant_order, "paid")])
        skewed_columns = {"order_id": expr("if(order_item_id % 3 = 0, -1, order_id)")}
        transforms = {ORDER_ITEMS: lambda df: df.withColumns(skewed_columns)}
        baseline_dir = write_modified_copy(
            spark, data_dir, tmp_path / "without", transforms
        )
        data_dir = write_modified_copy(
            spark, data_dir, tmp_path / "with", transforms | {ORDERS: outlier_df.union}
        )
    forecast = table(queries.daily_revenue_forecast(spark, data_dir)).sort_values(
        "order_date"
    )
    # Exclude the outlier order from the trailing mean; including it would make the baseline easier to beat.
    revenue_sql = f"SELECT sum(order_total_ngn) FROM ({ORDER_FACT_SQL}) WHERE order_date::DATE - DATE '{TRAINING_CUTOFF}'"
    trailing_total, holdout_total = (
        run_sql(baseline_dir, f"{revenue_sql} BETWEEN {span}")[0][0].as_py()
        for span in ("-28 AND -1", "0 AND 27")
    )

    assert list(forecast.order_date) == [
        TRAINING_CUTOFF + timedelta(offset) for offset in range(28)
    ]
    assert forecast.actual_revenue_ngn.sum() == holdout_total
    actual = forecast.actual_revenue_ngn
    assert mean_absolute_error(
        forecast.forecast_revenue_ngn, actual
    ) <= error_ratio * mean_absolute_error(trailing_total / 28, actual)


def write_revenue_dataset(output_dir, revenue, spend=()):
    """Write a dataset with one order per day whose total is that day's revenue."""
    orders = [(order_id, 1, day, "paid") for order_id, day in enumerate(revenue)]
    items = [
        (order_id, order_id, 1, 1, int(value))
        for order_id, value in enumerate(revenue.values())
    ]
    return write_data_dir(
        output_dir, {ORDERS: orders, ORDER_ITEMS: items, MARKETING_SPEND: spend}
    )


def test_revenue_forecast_learns_from_short_and_long_histories(spark, tmp_path):
    def forecast(name, revenue):
        data_dir = write_revenue_dataset(
            tmp_path / name,
            {TRAINING_CUTOFF - timedelta(age): x for age, x in revenue.items()},
        )
        return [
            row[-1]
            for row in collect_sorted_rows(
                queries.daily_revenue_forecast(spark, data_dir)
            )
        ]

    peak, *off_peak = forecast(
        "short", {age: 1800 if age == 7 else 1000 for age in range(1, 11)}
    )[:7]
    assert peak > 1.3 * max(off_peak) and min(off_peak) > 800
    flat_revenue = dict.fromkeys(range(1, 1500), 10**6)
    growing_revenue = flat_revenue | dict.fromkeys(range(1250, 1500), 10**5)
    assert (
        sum(forecast("grown", growing_revenue))
        > sum(forecast("steady", flat_revenue)) + 100
    )


def test_repeat_purchase_model_fits_on_forty_examples(spark, tmp_path, caplog):
    """One-order buyers always reorder and two-order buyers never do, contrary to what purchase frequency suggests."""
    order_ages = [
        (buyer, age + buyer)
        for buyer in range(40)
        for age in ((100, 130) if buyer % 2 else (100, 10))
    ]
    order_ages += [(98, 30), (99, 30), (99, 60)]
    orders = [
        (order_id, buyer, TRAINING_CUTOFF - timedelta(age), "paid")
        for order_id, (buyer, age) in enumerate(order_ages)
    ]
    predictions_df = queries.repeat_purchase_model(
        spark, write_data_dir(tmp_path, {ORDERS: orders})
    )
    assert [
        round(prob)
        for _, prob in collect_sorted_rows(
            predictions_df, "customer_id", "probability"
        )[-2:]
    ] == [1, 0]
    assert "no model can be fitted" not in caplog.text


def get_validated_recommendations(spark, data_dir):
    """Validate the recommendations and return each buyer's offers, training purchases and holdout purchases."""
    purchases_sql = f"""SELECT customer_id, product_id, order_date < '{TRAINING_CUTOFF}' AS early
                    FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)"""
    offers = defaultdict(list)
    train = defaultdict(set)
    holdout = defaultdict(set)
    for row in run_sql(data_dir, purchases_sql).to_pylist():
        (train if row["early"] else holdout)[row["customer_id"]].add(row["product_id"])
    for customer, rank, product in collect_sorted_rows(
        queries.product_recommendations(spark, data_dir)
    ):
        offers[customer].append(product)
        assert rank == len(offers[customer])

    catalog = set(
        run_sql(data_dir, "SELECT product_id FROM shop_products")[0].to_pylist()
    )
    assert offers.keys() <= train.keys()
    for customer, purchased in train.items():
        assert set(offers[customer]) <= catalog - purchased
        assert (
            len(set(offers[customer]))
            == len(offers[customer])
            == min(10, len(catalog - purchased))
        )
    return offers, train, holdout


def test_recommendations_beat_popularity_baseline(spark, usual_shop):
    offers, train, holdout = get_validated_recommendations(spark, usual_shop)
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        customer: [product for product in popular if product not in purchased][:10]
        for customer, purchased in train.items()
    }

    def count_hits(recommended):
        return sum(
            not holdout[customer].isdisjoint(recommended[customer])
            for customer in train
        )

    assert count_hits(offers) > count_hits(baseline)


def test_recommends_all_unpurchased_products_for_small_catalog(spark, awkward_shop):
    offers, _, _ = get_validated_recommendations(spark, awkward_shop)
    assert len(offers[1]) == 5


def reference_recommendations(baskets, catalog):
    """Yield expected recommendations for (buyer, products) baskets by brute-force scoring of the catalog."""
    order_counts = Counter(product for _, basket in baskets for product in basket)
    pair_counts = Counter(
        pair for _, basket in baskets for pair in permutations(basket, 2)
    )
    gains, purchases = Counter(), defaultdict(set)
    for (antecedent, consequent), pair_count in pair_counts.items():
        gain = Decimal(
            str(
                pair_count / (order_counts[antecedent] + 10)
                - order_counts[consequent] / len(baskets)
            )
        )
        if pair_count >= 3 and (
            gain := gain.quantize(Decimal("1e-6"), ROUND_HALF_UP)
        ) >= Decimal("0.02"):
            gains[antecedent, consequent] = gain
    for buyer, basket in baskets:
        purchases[buyer] |= basket
    buyer_counts = Counter(
        product for purchased in purchases.values() for product in purchased
    )
    for buyer, purchased in purchases.items():
        scores = {
            product: float(sum(gains[x, product] for x in purchased))
            + buyer_counts[product] / len(purchases)
            for product in catalog - purchased
        }
        ranked = sorted(
            scores,
            key=lambda product: (-scores[product], -buyer_counts[product], product),
        )
        yield from (
            (buyer, rank, product) for rank, product in enumerate(ranked[:10], start=1)
        )


def test_recommendation_partitions_scale_with_buyers_and_results_match_reference(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(recommendations, "_TASK_CANDIDATES", 250, raising=False)
    monkeypatch.setattr(recommendations, "_RANKS_PER_ROW", 7)
    cores = spark.sparkContext.defaultParallelism
    rng = np.random.default_rng(10)
    # Skew the data: buyer 0 places 10% of the orders, and product 0 appears in every second order.
    baskets = [
        (
            n if n % 10 else 0,
            {
                base_product,
                base_product + 1,
                int(rng.integers(1, 90)),
                base_product * (n % 2),
            },
        )
        for n, base_product in enumerate(rng.integers(1, 60, 50 * cores).tolist())
    ]
    items = [
        (order_id, product)
        for order_id, (_, basket) in enumerate(baskets)
        for product in basket
    ]
    tables = {
        ORDERS: [
            (order_id, buyer, "2026-06-01", "paid")
            for order_id, (buyer, _) in enumerate(baskets)
        ],
        ORDER_ITEMS: [(n, *item, 1, 5) for n, item in enumerate(items)],
        PRODUCTS: [(product, "Pan", "Home", 1, 1) for product in range(100)],
    }
    offers_df = queries.product_recommendations(spark, write_data_dir(tmp_path, tables))
    assert collect_sorted_rows(offers_df) == sorted(
        reference_recommendations(baskets, set(range(100)))
    )

    offers_df.explain()
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(customer_id[^)]*, (\d+)\)", capsys.readouterr().out
    )
    assert max(map(int, partition_counts)) > 3 * cores


def test_hot_product_and_buyer_keys_do_not_skew_candidate_partitions(
    spark, monkeypatch
):
    """Product 0 has 5,000 buyers and buyer 0 has 5,000 products; association rules link each product to the next nine."""
    monkeypatch.setattr(recommendations, "_TASK_CANDIDATES", 10_000)
    ids_df = spark.range(5000)
    purchases_df = ids_df.selectExpr(
        "stack(2, id, 0L, 0L, id) AS (customer_id, product_id)"
    ).distinct()
    rules_df = ids_df.selectExpr(
        "id AS premise",
        "explode(sequence(id + 1, id + 9)) AS product_id",
        "0.1 AS gain",
    )
    popularity_df = ids_df.selectExpr(
        "id AS product_id", "id AS rank", "if(id = 0, 5000L, 1L) AS buyers"
    )
    antecedents_df = popularity_df.selectExpr(
        "product_id AS premise", "9 * buyers AS candidates"
    )

    rule_candidates_df = recommendations._generate_rule_candidates(
        purchases_df.toDF("customer_id", "premise"), rules_df, antecedents_df
    )
    for candidates_df in (
        rule_candidates_df,
        recommendations._generate_candidates(
            purchases_df, rules_df, popularity_df, offers=10
        ),
    ):
        partition_sizes = [
            size
            for _, size in collect_sorted_rows(
                candidates_df.groupBy(spark_partition_id()).count()
            )
        ]
        assert max(partition_sizes) < 20_000 < 80_000 < sum(partition_sizes)


def test_conversion_model_beats_overall_rate_baseline(spark, usual_shop):
    predictions = table(queries.campaign_conversion_model(spark, usual_shop))
    clicks_sql = (
        f"FROM marketing_spend WHERE clicks > 0 AND spend_date {{}} '{TRAINING_CUTOFF}'"
    )
    overall_rate_sql = f"SELECT sum(conversions) / sum(clicks) {clicks_sql.format('<')} AND conversions >= 0"
    overall_rate = run_sql(usual_shop, overall_rate_sql)[0][0].as_py()

    assert len(predictions) == len(run_sql(usual_shop, clicks_sql.format(">=")))
    assert (predictions.expected_conversions >= 0).all()
    labelled = predictions[predictions.conversions >= 0]
    baseline_error = mean_absolute_error(
        labelled.clicks * overall_rate, labelled.conversions
    )
    assert (
        mean_absolute_error(labelled.expected_conversions, labelled.conversions)
        <= 0.8 * baseline_error
    )


def test_attribution_recovers_simulated_effects(spark, tmp_path):
    rng = np.random.default_rng(8)
    days = [date(2025, 1, 1) + timedelta(offset) for offset in range(500)]
    revenue = np.array(
        [
            50_000 + 20 * offset + 8_000 * (day.weekday() == 5)
            for offset, day in enumerate(days)
        ],
        float,
    )
    spend, expected = [], {}
    for channel, effect in {"search": 30_000, "radio": 10_000, "display": 0}.items():
        amounts = rng.integers(100, 4000, len(days)) * np.repeat(
            rng.random(50) < 0.7, 10
        )
        adstock = np.convolve(amounts, 0.4 * 0.6 ** np.arange(28))[: len(days)]
        contribution = effect * adstock / (adstock + adstock[amounts > 0].mean())
        revenue += contribution
        expected[channel] = contribution.sum()
        name_variants = rng.choice([channel, f"{channel.title()} "], len(days))
        spend += [
            (channel, "Name", *row, None, None, "2027-01-01")
            for row in zip(name_variants, days, amounts)
        ]
    data_dir = write_revenue_dataset(
        tmp_path, dict(zip(days, rng.normal(revenue, 500))), spend
    )

    channels = table(queries.channel_revenue_attribution(spark, data_dir)).set_index(
        "channel"
    )
    assert channels.attributed_revenue_ngn.to_dict() == pytest.approx(
        expected, abs=0.02 * expected["search"]
    )
    search = channels.loc["search"]
    assert search.carry_over == 0.6
    assert 0 < search.marginal_return_per_naira < search.return_per_naira
    assert search.holdout_error_ngn < 600 < 4000 < search.baseline_holdout_error_ngn


@pytest.mark.parametrize("effect", [0, 20_000])
def test_attribution_reports_all_channels_and_ignores_noise(spark, tmp_path, effect):
    """Only the lowest-spend of the 20 channels can have an effect, and spend starts before the first order."""
    rng = np.random.default_rng(9)
    days = [date(2025, 1, 1) + timedelta(offset) for offset in range(400)]
    amounts = {
        f"channel {n:02}": rng.integers(0, 100 * (n + 1), len(days)) for n in range(20)
    }
    spend = [
        (name, "Name", name, *row, None, None, "2027-01-01")
        for name in amounts
        for row in zip(days, amounts[name])
    ]
    revenue = rng.normal(
        50_000 + effect * amounts["channel 00"] / (amounts["channel 00"] + 50), 1000
    )
    data_dir = write_revenue_dataset(
        tmp_path, dict(zip(days[50:], revenue[50:])), spend
    )

    channels = table(queries.channel_revenue_attribution(spark, data_dir)).set_index(
        "channel"
    )
    assert channels.spend_ngn.to_dict() == {
        name: int(daily_spend.sum()) for name, daily_spend in amounts.items()
    }
    attributed = channels.attributed_revenue_ngn
    assert (
        attributed["channel 00"] > 0.8 * attributed.sum()
        if effect
        else (attributed == 0).all()
    )


@pytest.fixture(scope="module")
def shop_without_a_future(spark, small_shop, tmp_path_factory):
    masked_conversions = when(col("spend_date") < TRAINING_CUTOFF, col("conversions"))
    transforms = {
        ORDERS: lambda df: df.where(col("order_date").cast("date") < TRAINING_CUTOFF),
        MARKETING_SPEND: lambda df: df.withColumn("conversions", masked_conversions),
    }
    return write_modified_copy(
        spark, small_shop, tmp_path_factory.mktemp("past"), transforms
    )


PREDICTION_COLUMNS = {
    queries.repeat_purchase_model: ["customer_id", "probability"],
    queries.customer_value_forecast: ["customer_id", "predicted_value_ngn"],
    queries.daily_revenue_forecast: ["order_date", "forecast_revenue_ngn"],
    queries.campaign_conversion_model: [
        "campaign_id",
        "spend_date",
        "expected_conversions",
    ],
    queries.product_recommendations: ["customer_id", "offer_rank", "product_id"],
}


@pytest.mark.parametrize("query", PREDICTION_COLUMNS, ids=lambda query: query.__name__)
def test_predictions_are_independent_of_future_data_and_file_layout(
    spark, small_shop, shop_without_a_future, query
):
    with_future, without_future = (
        [
            row[-1]
            for row in collect_sorted_rows(
                query(spark, data_dir), *PREDICTION_COLUMNS[query]
            )
        ]
        for data_dir in (small_shop, shop_without_a_future)
    )
    assert with_future and with_future == pytest.approx(without_future, rel=1e-9)


@pytest.fixture(scope="module")
def lone_buyer_shop(tmp_path_factory):
    """Write a dataset with a single buyer and two orders, one of which has a mistyped year."""
    orders = [(1, 1, "0026-06-01", "paid"), (2, 1, "2026-06-01", "paid")]
    tables = {
        ORDERS: orders,
        ORDER_ITEMS: [(1, 1, 1, 1, 5), (2, 2, 1, 1, -7)],
        PRODUCTS: [(1, "Pan", "Home", 1, 1)],
    }
    return write_data_dir(tmp_path_factory.mktemp("lone"), tables)


@pytest.mark.parametrize("shop", ["awkward_shop", "lone_buyer_shop", "empty_shop"])
@pytest.mark.parametrize(
    "query",
    [
        *PREDICTION_COLUMNS,
        queries.rfm_customer_clusters,
        queries.channel_revenue_attribution,
    ],
    ids=lambda query: query.__name__,
)
def test_outputs_are_finite_and_non_negative_on_sparse_data(
    spark, request, query, shop
):
    outputs = (
        table(query(spark, request.getfixturevalue(shop))).iloc[:, -1].to_numpy(float)
    )
    assert np.isfinite(outputs).all() and (outputs >= 0).all()
