"""Product recommendations based on association rules and popularity.

A product's score for a customer is the share of all buyers who purchased it, plus the gain of every rule
"x -> product" whose antecedent x the customer has purchased. A product with no matching rule is scored by
popularity alone, so the candidates can be limited to rule consequents and the top of the popularity
ranking, without scoring the whole catalog for each customer.

Candidates far outnumber purchases, but Spark sizes tasks by their input. The candidates are therefore
counted first, and that count sets the number of partitions used to generate and score them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    desc,
    expr,
    isnull,
    lit,
    pmod,
    row_number,
    try_divide,
    when,
    xxhash64,
)

from tillbook.functions.dates import to_day
from tillbook.operators.relational import union_all
from tillbook.operators.running import with_running_aggregates
from tillbook.reports.baskets import pair_affinity
from tillbook.session import run_concurrently
from tillbook.sources.folders import materialize

_MIN_SHARED_ORDERS = 3
# Minimum probability gain for a rule, and the pseudo-count of orders used to smooth its confidence.
_MIN_GAIN, _DOUBT_ORDERS = 0.02, 10
_GAIN_TYPE = "decimal(7, 6)"
_RANKS_PER_ROW = 1000
# Target candidates per task, and the approximate maximum share of them in one salt bucket of a customer or
# antecedent. Both affect only performance, not results.
_TASK_CANDIDATES, _PIECE_SHARE = 1_000_000, 0.1


def recommend(
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    cutoff: date,
    offers: int = 10,
) -> DataFrame:
    """Return the top ``offers`` unpurchased products for each customer with a purchase, as of the cutoff."""
    past_orders = orders.where(to_day("order_date") < cutoff).select(
        "order_id", "customer_id"
    )
    valid_lines = lines.select("order_id", "product_id").join(
        products, "product_id", "left_semi"
    )
    purchases = materialize(valid_lines.join(past_orders, "order_id"))

    def rank_catalog() -> tuple[DataFrame, DataFrame]:
        interactions = materialize(
            purchases.select("customer_id", "product_id").distinct()
        )
        return interactions, materialize(_rank_by_popularity(products, interactions))

    (interactions, popularity), rules = run_concurrently(
        lines.sparkSession,
        rank_catalog,
        lambda: materialize(_mine_association_rules(purchases)),
    )

    candidates = _generate_candidates(interactions, rules, popularity, offers)
    aggregated = candidates.groupBy(
        "customer_id", "piece", "product_id", "rank", "buyers"
    ).agg(F.sum("gain").alias("gain"), bool_or(isnull("gain")).alias("owned"))
    buyer_share = try_divide(
        "buyers", interactions.select(count_distinct("customer_id")).scalar()
    )
    scored = aggregated.where("NOT owned").withColumn(
        "score", col("gain") + buyer_share
    )

    # Spark applies the rank limit within each task first, so a customer with many candidates does not cause skew.
    score_window = Window.partitionBy("customer_id").orderBy(desc("score"), "rank")
    ranked = scored.withColumn("offer_rank", row_number().over(score_window))
    return ranked.where(col("offer_rank") <= offers).select(
        "customer_id", "offer_rank", "product_id"
    )


def _mine_association_rules(purchases: DataFrame) -> DataFrame:
    """Mine ``premise`` -> ``product_id`` rules, where ``gain`` is smoothed confidence minus the consequent's support.

    Gains are decimals so that their sums, and hence the recommendations, do not depend on row order.
    """
    directed_pairs = pair_affinity(purchases, _MIN_SHARED_ORDERS).selectExpr(
        "orders_together",
        "lift",
        "stack(2, product_a, orders_a, product_b, product_b, orders_b, product_a) AS (premise, orders, product_id)",
    )
    gain = f"orders_together / (orders + {_DOUBT_ORDERS}) - orders_together / orders / lift"
    rules = directed_pairs.selectExpr(
        "premise", "product_id", f"CAST({gain} AS {_GAIN_TYPE}) AS gain"
    )
    return rules.where(col("gain") >= _MIN_GAIN)


def _rank_by_popularity(products: DataFrame, interactions: DataFrame) -> DataFrame:
    """Rank all products by descending buyer count, starting at 0."""
    counts = (
        products.select("product_id")
        .join(interactions.groupBy("product_id").count(), "product_id", "left")
        .fillna(0)
    )
    ranked = with_running_aggregates(
        counts, order_by=[desc("count"), "product_id"], sum_before={"rank": lit(1)}
    )
    return ranked.selectExpr("product_id", "rank", "count AS buyers")


def _generate_candidates(
    interactions: DataFrame, rules: DataFrame, popularity: DataFrame, offers: int
) -> DataFrame:
    """Generate rule and popularity candidates, in bounded partitions keyed by customer and salt (``piece``).

    Each purchased product adds a row with a null gain, so one aggregation both sums gains and flags exclusions.
    """
    self_rules = popularity.withColumn("premise", col("product_id"))
    consequents = materialize(
        rules.join(popularity, "product_id").unionByName(
            self_rules, allowMissingColumns=True
        )
    )
    n_buyers = F.max(when(isnull("gain"), col("buyers")))
    antecedents = materialize(
        consequents.groupBy("premise").agg(
            count("*").alias("targets"), (count("*") * n_buyers).alias("candidates")
        )
    )
    purchased = interactions.withColumnRenamed("product_id", "premise")
    # If a customer has purchased n products, the top n + offers ranks contain enough unpurchased ones.
    depth = count("*") + offers
    by_customer = purchased.join(antecedents, "premise").groupBy("customer_id")
    customers = materialize(
        by_customer.agg(
            depth.alias("depth"), (depth + F.sum("targets")).alias("candidates")
        )
    )

    sources = _generate_rule_candidates(
        purchased, consequents, antecedents
    ), _generate_popular_candidates(customers, popularity)
    candidates = union_all(
        df.select("customer_id", *popularity.columns, "gain") for df in sources
    )
    candidates = _salt_skewed_keys(
        candidates, customers, "customer_id", pmod(xxhash64("product_id"), "pieces")
    )
    return candidates.repartition(
        _estimate_num_partitions(customers, "candidates"), "customer_id", "piece"
    )


def _generate_rule_candidates(
    purchased: DataFrame, consequents: DataFrame, antecedents: DataFrame
) -> DataFrame:
    """Join purchased products to their rule consequents, using a salted join to handle skew from best sellers."""
    purchased = _salt_skewed_keys(
        purchased, antecedents, "premise", pmod(xxhash64("customer_id"), "pieces")
    )
    replicated = _salt_skewed_keys(
        consequents, antecedents, "premise", expr("explode(sequence(0L, pieces - 1))")
    )
    n_tasks = _estimate_num_partitions(antecedents, "candidates")
    keys = ["premise", "piece"]
    # A broadcast join would send all consequents to every task, which needs only those of its own antecedents.
    return purchased.repartition(n_tasks, *keys).join(
        replicated.repartition(n_tasks, *keys).hint("shuffle_hash"), keys
    )


def _generate_popular_candidates(
    customers: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Return the ``depth`` most popular products for each customer, with a gain of 0."""
    # Explode in two steps to bound the array size, even for a customer who purchased the whole catalog.
    chunks = customers.selectExpr(
        "*", f"explode(sequence(0L, depth - 1, {_RANKS_PER_ROW}L)) AS start"
    )
    lookups = chunks.repartition(
        _estimate_num_partitions(customers, "depth"), "customer_id", "start"
    ).selectExpr(
        "customer_id",
        "start",
        f"explode(sequence(start, least(start + {_RANKS_PER_ROW}, depth) - 1)) AS first_rank",
    )
    ranking = popularity.withColumn(
        "first_rank", F.min("rank").over(Window.partitionBy("product_id"))
    )
    # Broadcast the top ranks: every customer joins to them, so a shuffle by rank would be heavily skewed.
    top = broadcast(ranking.where(col("first_rank") < _RANKS_PER_ROW))
    joined = lookups.where("start = 0").join(top, "first_rank"), lookups.where(
        "start > 0"
    ).join(ranking, "first_rank")
    return union_all(joined).withColumn("gain", lit(0).cast(_GAIN_TYPE))


def _salt_skewed_keys(
    df: DataFrame, counts: DataFrame, key: str, salt: Column
) -> DataFrame:
    """Add ``salt`` as column ``piece``. It can reference ``pieces``, the key's bucket count derived from ``counts``."""
    n_buckets = ceil(col("candidates") / (_TASK_CANDIDATES * _PIECE_SHARE))
    # Broadcast only the skewed keys, of which there are at most a few per task.
    skewed_keys = broadcast(
        counts.select(key, n_buckets.alias("pieces")).where("pieces > 1")
    )
    return (
        df.join(skewed_keys, key, "left")
        .fillna(1, "pieces")
        .withColumn("piece", salt)
        .drop("pieces")
    )


def _estimate_num_partitions(counts: DataFrame, column: str) -> int:
    """Return the number of partitions needed for the candidate counts in ``column``, at least one per core."""
    total = counts.agg(F.sum(column)).first()[0] or 0
    return max(
        total // _TASK_CANDIDATES + 1,
        counts.sparkSession.sparkContext.defaultParallelism,
    )
