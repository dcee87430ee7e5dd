"""End-to-end CLI tests, from warehouse refresh to reports and SQL."""

import json

import pytest

from bankmart import Warehouse, schemas
from bankmart.cli import main
from bankmart.definitions import get_sql_definition
from bankmart.reports import queries
from bankmart.sources.csv import write_csv
from bankmart.sources.tables import Table
from bankmart.streaming.transactions import FactIngest
from tests.support import assert_equals_sql, get_data_dir

YEAR_END_ARGS = ["--loaded-at", "2026-01-01T01:00"]


@pytest.fixture(scope="module")
def source():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="module")
def warehouse(spark, source, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warehouse"))
    assert main(["refresh", source, path, *YEAR_END_ARGS], spark) == 0
    return path


def test_list_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert (
        "velocity_alerts                Five or more outflows"
        in capsys.readouterr().out
    )


def test_stage_then_load(spark, source, folder, capsys):
    write_csv(Warehouse(spark, source).staged(schemas.CUSTOMERS), f"{folder}/in")
    main(["stage", "stg_customers", f"{folder}/in", folder, "--missing-tokens"], spark)
    main(["load", "dim_customers", folder, folder, *YEAR_END_ARGS], spark)
    stage_metrics, load_metrics = map(json.loads, capsys.readouterr().out.splitlines())
    assert (
        stage_metrics["rows_staged"]
        == load_metrics["rows_staged"]
        > load_metrics["rows_loaded"]
    )
    assert_equals_sql(
        Warehouse(spark, folder).customers, source, get_sql_definition("dim_customers")
    )


def test_only_option_runs_single_report(spark, warehouse, tmp_path):
    main(["reports", warehouse, str(tmp_path), "--only", "channel_usage"], spark)
    assert [path.name for path in tmp_path.iterdir()] == ["channel_usage"]


def test_query_writes_output_table(spark, source, warehouse, folder):
    main(["query", "fraud_watchlist", warehouse, "--output", folder], spark)
    assert_equals_sql(
        Table(spark, folder).read(), source, get_sql_definition("fraud_watchlist")
    )


def test_query_options_override_defaults(spark, source, folder):
    date_range_args = ["first_day=2024-02-01", "last_day=2024-03-01"]
    main(
        [
            "query",
            "build_calendar",
            source,
            "--output",
            folder,
            "--set",
            *date_range_args,
        ],
        spark,
    )
    assert Table(spark, folder).read().count() == 30
    with pytest.raises(SystemExit, match="no option named colour"):
        main(["query", "build_calendar", source, "--set", "colour=red"], spark)


def test_saved_model_scores_all_timestamped_transactions(spark, warehouse, folder):
    main(["train", "fraud", warehouse, folder], spark)
    main(["score", "fraud", warehouse, folder, "--output", f"{folder}/scores"], spark)
    timestamped_df = Warehouse(spark, warehouse).facts.dropna(subset="transaction_at")
    assert (
        Table(spark, f"{folder}/scores").read().dropna().count()
        == timestamped_df.count()
    )


def test_report_on_stored_tables_prunes_columns(spark, warehouse, capsys):
    queries.region_performance(spark, warehouse).explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<branch_id:bigint,amount:decimal(18,2)>" in plan
    assert "WindowGroupLimit" not in plan


def test_stream_ingests_csv_files(spark, source, folder):
    transactions_df = Warehouse(spark, source).staged(schemas.TRANSACTIONS)
    write_csv(
        transactions_df.select(transactions_df.columns[::-1]),
        f"{folder}/in/stg_transactions",
    )
    main(["stream", FactIngest.name, f"{folder}/in", folder, "--csv"], spark)
    assert_equals_sql(
        FactIngest(spark, folder).result(),
        source,
        get_sql_definition("stream_fact_ingest"),
    )
    with pytest.raises(SystemExit, match="needs numbered lines"):
        main(["stream", "live_feed", f"{folder}/in", folder, "--csv"], spark)
