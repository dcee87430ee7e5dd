"""Tests for date normalization, quarantine replay and erasure on small synthetic datasets."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from bankmart import Clock, Warehouse, schemas
from bankmart.cli import main
from bankmart.clock import YEAR_END_CLOSE
from bankmart.functions.spellings import SLASH_DATE_FORMATS
from bankmart.plans.erasure import Erasure
from bankmart.plans.history import merge_history
from bankmart.plans.loads import load_table
from bankmart.plans.normalizing import normalize_dates
from bankmart.plans.replay import QuarantineReplay
from bankmart.plans.targets import DIM_ACCOUNTS, DIM_CUSTOMERS, FACT_TRANSACTIONS
from bankmart.sources.tables import Table
from tests.support import make_dataframe, staged, collect_sorted_tuples


def load(spark, folder, target, columns: str, rows) -> None:
    records = [dict(zip([target.key, *columns.split()], row)) for row in rows]
    load_table(target, staged(spark, target.extract, records), folder, YEAR_END_CLOSE)


def test_slash_dates_parse_month_first_with_day_first_fallback(spark, tmp_path):
    (tmp_path / "transactions.csv").write_text(
        "transaction_id,transaction_date,transaction_at\n"
        "1,04/11/2023,4/11/2023 09:05\n"
        "2, 31/12/2024 ,31/12/2024 23:59:58\n"
        "3,2024-1-2,4/11/2023\n"
        "4,30/02/2024,4/11/2023 9:05\n"
        "5,004/11/2023,\n"
    )
    source = Warehouse(spark, str(tmp_path), date_forms=SLASH_DATE_FORMATS)
    for _ in range(2):
        summary_df = normalize_dates(source, f"{tmp_path}/out")
    assert collect_sorted_tuples(
        summary_df, "column_name", "matched_form", "value_count", "latest_at"
    ) == [
        ("transaction_at", "BAD", 2, None),
        ("transaction_at", "DAY_FIRST", 1, datetime(2024, 12, 31, 23, 59, 58)),
        ("transaction_at", "MISSING", 1, None),
        ("transaction_at", "MONTH_FIRST", 1, datetime(2023, 4, 11, 9, 5)),
        ("transaction_date", "BAD", 2, None),
        ("transaction_date", "DAY_FIRST", 1, datetime(2024, 12, 31)),
        ("transaction_date", "ISO", 1, datetime(2024, 1, 2)),
        ("transaction_date", "MONTH_FIRST", 1, datetime(2023, 4, 11)),
    ]
    normalized_df = Warehouse(spark, f"{tmp_path}/out").staged(schemas.TRANSACTIONS)
    assert collect_sorted_tuples(
        normalized_df, "transaction_id", "transaction_date", "transaction_at"
    ) == [
        (1, "2023-04-11", "2023-04-11 09:05:00"),
        (2, "2024-12-31", "2024-12-31 23:59:58"),
        (3, "2024-1-2", "4/11/2023"),
        (4, "30/02/2024", "4/11/2023 9:05"),
        (5, "004/11/2023", None),
    ]


def test_quarantine_replay_is_idempotent_after_partial_failure(
    spark, folder, monkeypatch
):
    rows = [
        (1, "2025-01-05", "5"),
        (1, "2025-01-05", "6,00"),
        # The next two rows sort in this order as staged, but in reverse order once repaired.
        (2, "12/31/2024", "12.500,00"),
        (2, "2024-01-01", "-7,50"),
        (2, "01/01/2024", "N/A"),
        (3, "2025-01-05", "12.50,00"),
    ]
    load(spark, folder, FACT_TRANSACTIONS, "transaction_date amount", rows)
    first_replay, second_replay, third_replay = (
        QuarantineReplay(Warehouse(spark, folder, Clock.at(datetime(2026, 1, day))))
        for day in (2, 3, 4)
    )
    initial_version = first_replay.facts.current()
    monkeypatch.setattr(first_replay.facts, "append", None)
    with pytest.raises(TypeError):
        first_replay.run()

    for replay in (second_replay, third_replay):
        replay.run()
        assert collect_sorted_tuples(replay.summary().drop("transaction_at")) == [
            (1, 1, 1, "ALREADY_LOADED", date(2025, 1, 5), 5),
            (2, 3, 2, "RECOVERED", date(2024, 12, 31), Decimal("12500.00")),
            (3, 1, 0, "STILL_MISSING", None, None),
        ]
        assert replay.facts.current().number == initial_version.number + 1
    assert set(initial_version.folders) < set(third_replay.facts.current().folders)
    assert collect_sorted_tuples(Warehouse(spark, folder).facts, "transaction_id") == [
        (1,),
        (2,),
    ]
    quarantined_df = third_replay.quarantine.read()
    assert collect_sorted_tuples(
        third_replay.record.read(), *quarantined_df.columns
    ) == collect_sorted_tuples(quarantined_df)


def test_erasure_nulls_foreign_keys_resumes_after_failure_and_lists_stale_folders(
    spark, tmp_path, monkeypatch, capsys
):
    folder = f"{tmp_path}/warehouse"
    load(
        spark, folder, DIM_CUSTOMERS, "birth_date", [(7, None), (7, "never"), (8, None)]
    )
    load(spark, folder, DIM_ACCOUNTS, "customer_id", [(70, 7), (80, 8)])
    transactions = [
        (1, 7, 70, "2025-01-05", "1"),
        (2, 8, 70, "2025-01-05", "2"),
        (3, 7, 80, None, "4"),
        (4, 8, 80, "2025-02-05", "8"),
        (5, 7, 70, "2025-02-05", "N/A"),
    ]
    columns = "customer_id account_id transaction_date amount"
    load(spark, folder, FACT_TRANSACTIONS, columns, transactions)
    warehouse = Warehouse(spark, folder)
    fact_table = FACT_TRANSACTIONS.table(spark, folder)
    merge_history(warehouse.customers, folder, date(2026, 1, 1))
    february_files = fact_table.read(months={"2025-02-01"}).inputFiles()
    requests_df = make_dataframe(spark, "customer_id bigint", [(7,), (7,), (None,)])
    erasure = Erasure(warehouse, requests_df)
    original_publish = Table.publish

    def fail_on_fact_publish(table, draft, **properties):
        if table.location.path == fact_table.location.path:
            raise SystemError("power cut")
        original_publish(table, draft, **properties)

    with monkeypatch.context() as patch, pytest.raises(SystemError):
        patch.setattr(Table, "publish", fail_on_fact_publish)
        erasure.run()
    assert collect_sorted_tuples(erasure.run()) == [
        ("dim_accounts", 2, 1, 0, 1, 1, None),
        ("dim_customers", 1, 0, 0, 1, 1, None),
        ("fact_transactions", 4, 0, 3, 4, 1, 15),
    ]
    fact_keys = collect_sorted_tuples(
        fact_table.read(), "transaction_id", "customer_id", "account_id"
    )
    assert fact_keys == [(1, None, None), (2, 8, None), (3, None, 80), (4, 8, 80)]
    assert fact_table.read(months={"2025-02-01"}).inputFiles() == february_files

    version = fact_table.current().number
    requests_df.write.parquet(f"{tmp_path}/list")
    assert main(["erase", folder, f"{tmp_path}/list"], spark) == 1
    assert fact_table.current().number == version
    folders_to_delete = tuple(
        json.loads(capsys.readouterr().out.splitlines()[-1])["folders_to_delete"]
    )
    files = map(str, tmp_path.glob("warehouse/**/*.parquet"))
    retained_files = [file for file in files if not file.startswith(folders_to_delete)]
    retained_df = spark.read.schema("customer_id bigint, account_id bigint").parquet(
        *retained_files
    )
    assert retained_df.filter("customer_id = 7 OR account_id = 70").isEmpty()
