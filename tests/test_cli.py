"""Test the command-line interface."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import desc

from tests.support import (
    assert_matches_sql,
    instant,
    make_rate_body,
    collect_sorted_rows,
)
from tillbook import cli
from tillbook.plans.plain_sql import REFRESHED_BUILD_REPORT_SQL
from tillbook.reports.plain_sql import TOP_SELLERS_SQL
from tillbook.sources.store import TableStore


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_query_applies_options_and_saves_result(spark, small_shop, tmp_path, capsys):
    cli.main(
        [
            "query",
            "report_top_sellers",
            "--data-dir",
            small_shop,
            "--n",
            "3",
            "--save-to",
            str(tmp_path),
        ]
    )
    assert "sales_rank" in capsys.readouterr().out
    saved_df = TableStore(spark, str(tmp_path)).read("report_top_sellers")
    assert_matches_sql(
        saved_df, small_shop, f"FROM ({TOP_SELLERS_SQL}) WHERE sales_rank <= 3"
    )


def test_query_runs_on_daily_refresh_output(spark, small_shop, tmp_path):
    cli.main(
        [
            "daily-refresh",
            "--source",
            small_shop,
            "--target",
            f"{tmp_path}/shop",
            "--database",
            "refreshed",
        ]
    )
    cli.main(
        [
            "query",
            "report_top_sellers",
            "--data-dir",
            f"{tmp_path}/shop",
            "--save-to",
            f"{tmp_path}/reports",
        ]
    )
    top_products_df = (
        spark.table("refreshed.mart_product_performance")
        .orderBy(desc("sales_value_ngn"), "product_id")
        .limit(10)
    )
    report_df = TableStore(spark, f"{tmp_path}/reports").read("report_top_sellers")
    assert (
        collect_sorted_rows(report_df, "product_id", "sales_value_ngn")
        == collect_sorted_rows(top_products_df, "product_id", "sales_value_ngn")
        != []
    )


def test_builds_warehouse_from_three_separate_loads(spark, awkward_shop, tmp_path):
    for command in (
        "reload-core --exports {0}/export_records.parquet --target {1}/a",
        "ingest-sheets --landing {0}/sheet_responses.parquet --initial {0}/marketing_spend.parquet --target {1}/b",
        "ingest-rates --landing {0}/rate_responses.parquet --initial {0}/exchange_rates.parquet --target {1}/b",
        "build-warehouse --source {1} --target {1}/models --as-of 2026-12-31 --database separately",
    ):
        cli.main([arg.format(awkward_shop, tmp_path) for arg in command.split()])
    report_df = TableStore(spark, f"{tmp_path}/models").read("build_report")
    assert_matches_sql(report_df, awkward_shop, REFRESHED_BUILD_REPORT_SQL)


@pytest.mark.parametrize("command", ["ingest-rates", "stream-rates"])
def test_json_lines_ingestion_is_idempotent(spark, tmp_path, command):
    landing_dir = tmp_path / "rates.json"
    target_dir = str(tmp_path / "target")
    landing_dir.mkdir()
    response = {
        "response_id": 1,
        "base_currency": "USD",
        "received_at": "2026-12-01T10:00:00",
        "body": make_rate_body(time=None),
    }
    (landing_dir / "poll-1.json").write_text(json.dumps(response))

    for _ in range(2):
        cli.main([command, "--landing", str(landing_dir), "--target", target_dir])
    history_df = TableStore(spark, target_dir).read("exchange_rates")
    assert collect_sorted_rows(history_df, "rate", "fetched_at") == [
        (1500.5, instant("2026-12-01 10:00"))
    ]


def test_parses_typed_options_and_omits_password_from_repr(tmp_path):
    parse_args = cli.build_parser().parse_args
    refresh_args = parse_args(
        ["daily-refresh", "--source", "a", "--target", "b", "--as-of", "2026-12-31"]
    )
    assert refresh_args.as_of == date(2026, 12, 31)

    # Dummy credentials for testing only.
    connection_file = tmp_path / "connection.json"
    connection_file.write_text(
        json.dumps(
            {
                "url": "jdbc:postgresql://db.example/shop",
                "properties": {"password": "hunter2"},
            }
        )
    )
    database = parse_args(
        ["deliver-marts", "--warehouse", "a", "--database", str(connection_file)]
    ).database
    assert database.properties == {"password": "hunter2"} and "hunter2" not in repr(
        database
    )
