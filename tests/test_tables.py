"""Tests for versioned tables, upserts and the shared scratch folder."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from bankmart.operators.integrity import IntegrityError, require_primary_key
from bankmart.operators.merge import merge_into, find_replaced_rows
from bankmart.runtime import create_scratch_path, get_shared_folder, store
from bankmart.sources.files import Location
from bankmart.sources.tables import UNDATED, Table
from tests.support import make_dataframe, collect_sorted_tuples

SCHEMA = "id int, day date, value string"
JANUARY, FEBRUARY, MARCH = (date(2025, month, 15) for month in (1, 2, 3))
ROWS = [(1, JANUARY, "a"), (2, FEBRUARY, "b"), (3, None, "c")]


@pytest.fixture
def table(spark, folder):
    partitioned_table = Table(spark, folder, "day")
    partitioned_table.replace(make_dataframe(spark, SCHEMA, ROWS))
    return partitioned_table


def test_rows_are_partitioned_by_month(table):
    assert table.months() == {"2025-01-01", "2025-02-01", UNDATED}
    assert collect_sorted_tuples(table.read()) == ROWS
    assert collect_sorted_tuples(table.read(months={UNDATED})) == ROWS[2:]


def test_month_filter_prunes_partitions_across_multiple_writes(spark, table, capsys):
    table.append(make_dataframe(spark, SCHEMA, [(4, JANUARY, "d")]))
    january_df = table.read(with_month=True).filter("stored_month = '2025-01-01'")
    assert collect_sorted_tuples(january_df) == [
        (1, JANUARY, "a", "2025-01-01"),
        (4, JANUARY, "d", "2025-01-01"),
    ]
    january_df.explain("formatted")
    assert "PartitionFilters: [isnotnull(stored_month" in capsys.readouterr().out


def test_create_if_absent_creates_empty_table_with_schema_only_once(spark, folder):
    table = Table(spark, folder)
    df = make_dataframe(spark, SCHEMA, ROWS)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create_if_absent(df.schema)
    assert table.read().dtypes == df.dtypes and table.read().isEmpty()
    table.replace(df)
    table.create_if_absent(df.schema)
    assert collect_sorted_tuples(table.read()) == ROWS


def test_failed_writes_and_unpublished_drafts_are_not_visible_to_readers(table):
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            table.read().withColumn("value", F.raise_error("disk full").cast("string"))
        )
    table.draft(table.read().filter("id = 1"))
    assert collect_sorted_tuples(table.read()) == ROWS


def test_self_overwrite_preserves_reader_snapshot(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id = 1"))
    assert (
        collect_sorted_tuples(table.read()),
        collect_sorted_tuples(snapshot_df),
    ) == (ROWS[:1], ROWS)
    [superseded_folder] = table.unused_folders()
    assert all(superseded_folder in file for file in snapshot_df.inputFiles())


def test_publish_rejects_second_concurrent_draft(table):
    first_draft = table.draft(table.read().filter("id = 1"))
    second_draft = table.draft(table.read())
    table.publish(first_draft)
    with pytest.raises(FileExistsError):
        table.publish(second_draft)
    assert collect_sorted_tuples(table.read()) == ROWS[:1]


def test_merge_moves_key_across_partitions_without_rewriting_others(spark, table):
    february_files = table.read(months={"2025-02-01"}).inputFiles()
    updates_df = make_dataframe(spark, SCHEMA, [(1, MARCH, None), (4, None, "d")])
    for _ in range(2):
        merge_into(table, updates_df, ["id"], check_key=True)
        assert collect_sorted_tuples(table.read()) == [
            (1, MARCH, None),
            *ROWS[1:],
            (4, None, "d"),
        ]
    assert table.months() == {"2025-02-01", "2025-03-01", UNDATED}
    assert table.read(months={"2025-02-01"}).inputFiles() == february_files


def test_new_keys_are_appended_until_partition_is_compacted(spark, table, monkeypatch):
    monkeypatch.setattr("bankmart.sources.tables.WRITES_BEFORE_COMPACTION", 3)
    write_counts = []
    for new_id in (7, 8, 9):
        merge_into(
            table, make_dataframe(spark, SCHEMA, [(new_id, JANUARY, "x")]), ["id"]
        )
        write_counts.append(table.current().writes["2025-01-01"])
    assert write_counts == [2, 3, 1]
    assert collect_sorted_tuples(table.read(), "id") == [
        (1,),
        (2,),
        (3,),
        (7,),
        (8,),
        (9,),
    ]


def test_compaction_bounds_folder_count_across_repeated_appends(
    spark, folder, monkeypatch
):
    monkeypatch.setattr("bankmart.sources.tables.WRITES_BEFORE_COMPACTION", 3)
    log_table = Table(spark, folder)
    for version in range(1, 10):
        log_table.append(spark.range(version, version + 1))
        assert (
            log_table.current().number == version
            and len(log_table.current().folders) <= 3
        )
    assert collect_sorted_tuples(log_table.read()) == [
        (version,) for version in range(1, 10)
    ]


def test_temporary_files_are_deleted_on_context_exit(spark):
    with store(
        make_dataframe(spark, SCHEMA, ROWS), last=F.max("value")
    ) as materialized:
        assert (
            collect_sorted_tuples(materialized.rows),
            materialized.count,
            materialized.figures["last"],
        ) == (ROWS, 3, "c")
        with pytest.raises(ValueError, match="does not lie in"):
            materialized.folder.discard_part(f"{materialized.folder.path}/../elsewhere")
    assert not any(
        Location(spark, file).exists() for file in materialized.rows.inputFiles()
    )


def test_superseded_partition_of_still_referenced_write_is_listed_as_unused(
    spark, table
):
    [january_file] = table.read(months={"2025-01-01"}).inputFiles()
    merge_into(table, make_dataframe(spark, SCHEMA, [(1, JANUARY, "x")]), ["id"])
    [superseded_folder] = table.unused_folders()
    assert (
        superseded_folder.endswith("stored_month=2025-01-01")
        and superseded_folder in january_file
    )


def test_merge_with_duplicate_keys_is_not_published(spark, table):
    updates_df = make_dataframe(spark, SCHEMA, [(9, JANUARY, "x"), (9, MARCH, "y")])
    with pytest.raises(IntegrityError, match="repeated"):
        merge_into(table, updates_df, ["id"], check_key=True)
    assert collect_sorted_tuples(table.read()) == ROWS


def test_primary_key_check_rejects_nulls(spark):
    df = make_dataframe(spark, SCHEMA, ROWS)
    assert require_primary_key(df, ["id"], ["value"]) == 3
    for key_columns, required_columns in [(["day"], []), (["id"], ["day"])]:
        with pytest.raises(IntegrityError, match="null"):
            require_primary_key(df, key_columns, required_columns)


def test_scratch_path_is_under_configured_shared_folder(spark):
    assert Path(create_scratch_path(spark, "test")).parent == Path(
        get_shared_folder(spark)
    )


def test_cluster_requires_configured_shared_folder():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=stub_context, conf={}))


def test_find_replaced_rows_pushes_down_key_range_filter(spark, table, capsys):
    updates_df = make_dataframe(spark, SCHEMA, [(2, MARCH, "x"), (7, MARCH, "y")])
    replaced_df = find_replaced_rows(table.read(), updates_df, ["id"])
    assert collect_sorted_tuples(replaced_df) == ROWS[1:2]
    replaced_df.explain("formatted")
    assert "GreaterThanOrEqual(id,2), LessThanOrEqual(id,7)" in capsys.readouterr().out
    assert find_replaced_rows(
        table.read(), updates_df.filter("false"), ["id"]
    ).isEmpty()


def test_merge_does_not_shuffle_rows_that_cannot_match(
    spark, table, without_broadcasts, monkeypatch, capsys
):
    same_partition_rows = [(1, JANUARY, "other"), (4, JANUARY, "d")]
    table.append(make_dataframe(spark, SCHEMA, same_partition_rows))

    def explain_and_draft(df, months, survivors):
        survivors.explain()
        assert collect_sorted_tuples(survivors) == same_partition_rows[1:]
        return Table.draft(table, df, months, survivors)

    monkeypatch.setattr(table, "draft", explain_and_draft)
    merge_into(table, make_dataframe(spark, SCHEMA, [(1, MARCH, "a")]), ["id", "value"])
    assert "SortMergeJoin" not in capsys.readouterr().out
    assert collect_sorted_tuples(table.read()) == [
        same_partition_rows[0],
        (1, MARCH, "a"),
        *ROWS[1:],
        same_partition_rows[1],
    ]
