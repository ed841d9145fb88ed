"""Physical plan tests for pushdown, shuffles and skew handling."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

from tillbook.learning.queries import product_recommendations
from tillbook.models import queries as models
from tillbook.models.orders import enrich_lines, build_order_fact_batch
from tillbook.operators.relational import join_skewed_summary
from tillbook.operators.running import with_running_aggregates
from tillbook.quality.queries import check_type_bounds
from tillbook.reports import queries as reports


@pytest.fixture
def plan_of(capsys):
    """Return a helper that captures a physical plan. With ``run``, it executes the query to get the final AQE plan."""

    def explain(df, run=False):
        if run:
            df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def hot_lines(spark, configure):
    """Return skewed line items: a third belong to one order and a third to one product.

    Disables automatic broadcast joins and lowers the AQE skew thresholds so this small dataset is treated as large.
    """
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    return spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id AS order_item_id",
        "if(id % 3 = 0, 0, id % 1000) AS order_id",
        "if(id % 3 = 1, 0, id % 1000) AS product_id",
        "hash(id) AS quantity",
        "1.00 AS unit_price",
    )


def test_mart_uses_column_pruning_and_partial_aggregation(spark, small_shop, plan_of):
    plan = plan_of(models.mart_monthly_revenue_growth(spark, small_shop))
    assert "product_id" not in plan and "status" not in plan
    assert "partial_sum" in plan


def test_order_fact_filter_is_pushed_down_to_both_scans(spark, small_shop, plan_of):
    plan = plan_of(models.fct_orders(spark, small_shop).where("order_id = 7"))
    assert len(re.findall(r"PushedFilters: \[[^]]*EqualTo\(order_id,7\)", plan)) == 2


def test_export_checks_scan_and_parse_once_without_shuffle_or_python_udfs(
    spark, small_shop, plan_of
):
    plan = plan_of(check_type_bounds(spark, small_shop))
    assert plan.count("FileScan") == plan.count("regexp_extract_all") == 1
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "query", [reports.report_monthly_category_leaders, product_recommendations]
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_shop, plan_of, query):
    plan = plan_of(query(spark, small_shop))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_enrich_lines_uses_skew_join_when_products_are_not_broadcast(
    spark, hot_lines, plan_of
):
    products_df = spark.range(1000).selectExpr(
        "id AS product_id", "'Kettle' AS product_name"
    )
    assert "skew=true" in plan_of(enrich_lines(hot_lines, products_df), run=True)


def test_order_fact_batch_uses_skew_join_for_large_order(spark, hot_lines, plan_of):
    orders_df = spark.range(1000).selectExpr(
        "id AS order_id", "1 AS customer_id", "NULL AS order_date", "'paid' AS status"
    )
    assert "skew=true" in plan_of(
        build_order_fact_batch(orders_df, hot_lines), run=True
    )


def test_join_skewed_summary_enables_skew_join_on_hot_key(hot_lines, plan_of):
    summary_df = hot_lines.groupBy("order_id").count()
    assert "skew=true" not in plan_of(hot_lines.join(summary_df, "order_id"), run=True)
    assert "skew=true" in plan_of(
        join_skewed_summary(hot_lines, summary_df, "order_id"), run=True
    )


def test_running_totals_distribute_single_group_across_partitions(spark, spread_out):
    single_group_df = spark.range(10_000).withColumn("key", lit(1))
    totals_df = with_running_aggregates(
        single_group_df, group_by=["key"], order_by=["id"], sum_before={"earlier": "id"}
    )
    partition_stats = (
        totals_df.groupBy(spark_partition_id())
        .agg(count("*").alias("rows"), F.max("earlier"))
        .collect()
    )
    assert max(stats.rows for stats in partition_stats) < 5000
