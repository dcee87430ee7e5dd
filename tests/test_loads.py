"""Test single-table loads, all-or-nothing strict loads and the nightly refresh on a small synthetic dataset."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest

from bankmart import Clock, Warehouse, schemas
from bankmart.clock import YEAR_END_CLOSE
from bankmart.operators.integrity import IntegrityError
from bankmart.plans.gate import strict_load
from bankmart.plans.loads import LoadReport, load_table, run_load
from bankmart.plans.refresh import Journal, Refresh, RefreshStopped
from bankmart.plans.targets import (
    DIM_ACCOUNTS,
    DIM_BRANCHES,
    DIM_FRAUDS,
    FACT_TRANSACTIONS,
    STAR,
)
from bankmart.sources.csv import write_csv
from tests.support import list_scratch_tables, staged, collect_sorted_tuples

BANK_EXTRACTS = {
    schemas.BRANCHES: [
        {"branch_id": 1, "branch_name": "Quay", "open_date": "2020-1-1"},
        {"branch_id": 1, "branch_name": "Market", "city": "x" * 101},
        {"branch_id": 1, "branch_name": "Abbey", "open_date": "2023-02-30"},
        {"branch_id": 2, "open_date": ""},
        {"open_date": "never"},
    ],
    schemas.CHANNELS: [{"channel_id": 1}],
    schemas.DATES: [{"full_date": "2025-01-05"}, {"full_date": "2025-1-5"}],
    schemas.CUSTOMERS: [{"customer_id": 1}],
    schemas.ACCOUNTS: [
        {"account_id": 1, "customer_id": 1, "branch_id": 1},
        {"account_id": 2, "branch_id": 2},
        {"account_id": 3, "account_no": "007"},
        {"account_id": 4, "account_no": "007", "customer_id": 9},
    ],
    schemas.TRANSACTIONS: [
        {
            "transaction_id": 1,
            "account_id": 1,
            "transaction_date": "2025-01-05",
            "amount": "5",
        },
        {"transaction_id": 2, "amount": "7"},
        {"transaction_id": 3, "account_id": 2, "amount": "100"},
        {"transaction_id": 4, "channel_id": 9, "transaction_date": "2025-01-06"},
    ],
    schemas.FRAUDS: [{"transaction_id": 3}],
    schemas.CHURN: [{"customer_id": 1}, {"customer_id": 1}, {}],
}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("bank")
    for extract, rows in BANK_EXTRACTS.items():
        staged(spark, extract, rows).write.parquet(f"{path}/{extract.name}.parquet")
    return Warehouse(spark, str(path))


class FlakySource(Warehouse):
    """A source that raises OSError on the first `failures` reads of the accounts extract."""

    def __init__(self, source, failures):
        super().__init__(source.spark, source.folder)
        self.failures = failures

    def staged(self, extract):
        if extract == schemas.ACCOUNTS and self.failures:
            self.failures -= 1
            raise OSError("share unavailable")
        return super().staged(extract)


def versions(spark, warehouse_dir):
    return [target.table(spark, warehouse_dir).current().number for target in STAR]


def test_load_reconciles_row_counts_and_is_idempotent(spark, source, folder):
    for _ in range(2):
        report = run_load(DIM_BRANCHES, source, folder)
        assert report == LoadReport("dim_branches", 5, 1, 2, 1, 0, 1, {"city": 1})
        stored_rows = collect_sorted_tuples(
            Warehouse(spark, folder).branches, "branch_name", "etl_loaded_at"
        )
        assert stored_rows == [("Market", datetime(2026, 1, 1, 1))]
        quarantine_df = DIM_BRANCHES.findings(spark, folder, "quarantine").read()
        assert collect_sorted_tuples(quarantine_df, "open_date", "reason") == [
            ("", "unreadable open_date"),
            ("2023-02-30", "unreadable open_date"),
        ]


def test_primary_key_violation_leaves_existing_table_unchanged(spark, source, folder):
    run_load(DIM_BRANCHES, source, folder)
    passthrough_target = replace(DIM_BRANCHES, transform=lambda df: df)
    with pytest.raises(IntegrityError):
        run_load(passthrough_target, source, folder)
    assert collect_sorted_tuples(Warehouse(spark, folder).branches, "branch_name") == [
        ("Market",)
    ]


def test_load_reports_unique_and_foreign_key_violations_but_keeps_rows(
    spark, source, folder
):
    assert run_load(DIM_ACCOUNTS, source, folder).rows_loaded == 4
    assert collect_sorted_tuples(
        DIM_ACCOUNTS.findings(spark, folder, "violations").read()
    ) == [
        ("shared value", "account_no", "007", 2),
        ("unknown parent", "branch_id", "2", 1),
        ("unknown parent", "customer_id", "9", 1),
    ]


def test_strict_load_publishes_only_valid_extracts(spark, source, folder):
    existing_branches_df = staged(spark, schemas.BRANCHES, [{"branch_id": 77}])
    load_table(DIM_BRANCHES, existing_branches_df, folder, YEAR_END_CLOSE)
    assert collect_sorted_tuples(strict_load(source, folder)) == [
        ("churn_staging", 0, 0, 0, True, 1),
        ("stg_accounts", 0, 0, 4, False, 0),
        ("stg_branches", 2, 1, 0, False, 0),
        ("stg_channels", 0, 0, 0, True, 1),
        ("stg_customers", 0, 0, 0, True, 1),
        ("stg_dates", 0, 0, 0, True, 1),
        ("stg_frauds", 0, 0, 0, True, 1),
        ("stg_transactions", 0, 0, 2, False, 0),
    ]
    warehouse = Warehouse(spark, folder)
    assert collect_sorted_tuples(warehouse.branches, "branch_id") == [(77,)]
    assert warehouse.churn.count() == 1 and not warehouse.is_published(DIM_ACCOUNTS)
    violations_df = DIM_BRANCHES.findings(spark, folder, "blocked").read()
    assert ("unreadable value", "open_date", "2023-02-30", 1) in collect_sorted_tuples(
        violations_df
    )


def test_refresh_cascades_rejections_and_retries_a_failed_load_once(
    spark, source, folder
):
    refresh = Refresh(FlakySource(source, failures=1), folder)
    refresh.run()
    summary = collect_sorted_tuples(refresh.summary())
    assert ("dim_accounts", 2, 1, 4, 3, 1, None) in summary
    assert ("fact_transactions", 1, 1, 4, 2, 2, Decimal(12)) in summary
    rejected_df = DIM_ACCOUNTS.findings(spark, folder, "rejected").read()
    assert collect_sorted_tuples(rejected_df, "account_id", "reason") == [
        (2, "unknown branch_id"),
        (3, "shared account_no"),
        (4, "shared account_no; unknown customer_id"),
    ]
    rejected_df = FACT_TRANSACTIONS.findings(spark, folder, "rejected").read()
    assert collect_sorted_tuples(rejected_df, "transaction_id", "reason") == [
        (3, "unknown account_id"),
        (4, "unknown transaction_date_id; unknown channel_id"),
    ]
    assert collect_sorted_tuples(
        spark.sql("SELECT transaction_id FROM fact_transactions")
    ) == [(1,), (2,)]
    assert (
        spark.table("fact_transactions").drop("stored_month").dtypes
        == source.facts.dtypes
    )


def test_csv_refresh_parses_each_row_once_and_drops_scratch_tables(
    spark, source, tmp_path
):
    for target in STAR:
        write_csv(
            source.staged(target.extract), f"{tmp_path}/in/{target.extract.name}.csv"
        )
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    class CountingSource(Warehouse):
        def delivered(self, extract):
            return super().delivered(extract).mapInArrow(count_rows, extract.schema)

    tables_before = list_scratch_tables(spark)
    Refresh(CountingSource(spark, f"{tmp_path}/in"), f"{tmp_path}/out").run()
    assert row_counter.value == sum(
        len(BANK_EXTRACTS[target.extract]) for target in STAR
    )
    assert list_scratch_tables(spark) == tables_before
    assert collect_sorted_tuples(
        Warehouse(spark, f"{tmp_path}/out").facts, "transaction_id"
    ) == [(1,), (2,)]


def test_refresh_skips_downstream_tables_when_a_load_fails_twice(spark, source, folder):
    refresh = Refresh(FlakySource(source, failures=2), folder)
    with pytest.raises(OSError, match="share unavailable"):
        refresh.run()
    assert [refresh.journal.count(t.name, "started") for t in STAR] == [
        1,
        1,
        1,
        1,
        2,
        0,
        0,
    ]


def test_stopped_refresh_preserves_existing_facts_and_is_resumable(
    spark, source, folder
):
    existing_facts_df = staged(spark, schemas.TRANSACTIONS, [{"transaction_id": 77}])
    load_table(
        FACT_TRANSACTIONS, existing_facts_df, folder, Clock.at(datetime(2025, 12, 31))
    )
    with pytest.raises(RefreshStopped):
        Refresh(source, folder).run(lambda target: target is FACT_TRANSACTIONS)
    assert collect_sorted_tuples(Warehouse(spark, folder).facts, "transaction_id") == [
        (77,)
    ]
    versions_after_stop = versions(spark, folder)

    Refresh(source, folder).run()
    versions_after_resume = versions(spark, folder)
    assert versions_after_resume[:5] == versions_after_stop[:5]
    assert collect_sorted_tuples(Warehouse(spark, folder).facts, "transaction_id") == [
        (1,),
        (2,),
    ]

    rerun = Refresh(source, folder)
    rerun.run()
    assert versions(spark, folder) == versions_after_resume
    assert rerun.journal.count("refresh", "started") == 2


def test_table_published_just_before_a_crash_is_not_reloaded(
    source, folder, monkeypatch
):
    original_record = Journal.record

    def crash_before_last_entry(journal, subject, event, **details):
        if (subject, event) == (DIM_FRAUDS.name, "finished"):
            raise SystemError("power cut")
        return original_record(journal, subject, event, **details)

    with monkeypatch.context() as patch, pytest.raises(SystemError):
        patch.setattr(Journal, "record", crash_before_last_entry)
        Refresh(source, folder).run()
    restarted = Refresh(source, folder)
    restarted.run()
    assert collect_sorted_tuples(
        restarted.summary(), "attempts", "published_in_run"
    ) == [(1, 1)] * len(STAR)
