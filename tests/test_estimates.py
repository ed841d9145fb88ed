"""Test sketch-based estimates against exact results."""

import math

import pytest

from tests.support import collect_sorted_rows, run_sql
from tillbook.reports import plain_sql, queries

pytestmark = pytest.mark.parametrize("shop", ["large_shop", "awkward_shop"])


@pytest.mark.parametrize(
    ("query", "exact_sql", "estimates"),
    [
        (queries.approx_unique_buyers, plain_sql.EXACT_BUYERS_PER_PERIOD_SQL, 1),
        (queries.approx_rolling_active_buyers, plain_sql.EXACT_ROLLING_BUYERS_SQL, 2),
        (queries.approx_category_reach, plain_sql.EXACT_CATEGORY_REACH_SQL, 2),
    ],
    ids=["per period", "rolling", "per category"],
)
def test_distinct_counts_are_within_tolerance_and_other_columns_are_exact(
    spark, request, shop, query, exact_sql, estimates
):
    data_dir = request.getfixturevalue(shop)
    result_df = query(spark, data_dir)
    exact_rows = sorted(
        tuple(row.values())
        for row in run_sql(data_dir, exact_sql).select(result_df.columns).to_pylist()
    )
    for row, exact_row in zip(collect_sorted_rows(result_df), exact_rows, strict=True):
        assert row[:-estimates] == exact_row[:-estimates]
        for estimate, exact_count in zip(row[-estimates:], exact_row[-estimates:]):
            assert abs(estimate - exact_count) <= (
                max(2, 0.05 * exact_count) if exact_count else 0
            )


def test_quantiles_are_within_rank_error_tolerance(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    exact_rows = run_sql(
        data_dir, f"{plain_sql.SORTED_ORDER_VALUES_SQL} ORDER BY 1"
    ).to_pylist()
    for row, exact_row in zip(
        collect_sorted_rows(queries.approx_order_value_quantiles(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        totals = exact_row["totals"]
        n = len(exact_row["totals"])
        assert (*row[:3], row[-1]) == (exact_row["month"], n, totals[0], totals[-1])
        for estimate, q in zip(row[3:6], (0.5, 0.9, 0.99)):
            min_rank = max(math.floor((q - 0.002) * n), 1)
            max_rank = min(math.ceil((q + 0.002) * n + 1), n)
            assert totals[min_rank - 1] <= estimate <= totals[max_rank - 1]
