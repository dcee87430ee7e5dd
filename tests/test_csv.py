"""Tests for reading and staging CSV files. All data, including malformed input, is synthetic."""

import csv
import gzip
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from bankmart import Warehouse, schemas
from bankmart.functions.spellings import DateFormat
from bankmart.plans.staging import stage_csv, stage_feed
from bankmart.plans.targets import TARGETS
from bankmart.runtime import session_setting
from bankmart.sources.csv import CsvFormat, HeaderError, read_csv, write_csv
from bankmart.sources.extracts import read_extract
from bankmart.sources.tables import Table
from tests.support import get_data_dir, staged, collect_sorted_tuples


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def test_csv_round_trip_preserves_values(spark, folder):
    texts = [
        "",
        None,
        " a ",
        "007",
        "a,b",
        'a"b',
        '"',
        "a\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "#é😀",
        "NA",
    ]
    df = staged(
        spark, schemas.CHANNELS, [{"channel_code": t, "description": t} for t in texts]
    )
    write_csv(df, f"{folder}/stg_channels.csv")
    assert collect_sorted_tuples(
        read_extract(spark, folder, schemas.CHANNELS)
    ) == collect_sorted_tuples(df)


@pytest.mark.parametrize("target", TARGETS.values(), ids=TARGETS)
def test_csv_and_parquet_extracts_produce_same_table(spark, folder, target):
    original = Warehouse(spark, get_data_dir("sf0.001"))
    write_csv(
        original.staged(target.extract).repartition(3),
        f"{folder}/{target.extract.name}.csv",
    )
    assert collect_sorted_tuples(
        Warehouse(spark, folder).table(target)
    ) == collect_sorted_tuples(original.table(target))


def test_columns_are_matched_by_header_and_missing_columns_are_null(spark, tmp_path):
    write(tmp_path / "customers.csv", "﻿phone,customer_id\r\n0812,7.0\r\n")
    df = read_extract(spark, str(tmp_path), schemas.CUSTOMERS)
    assert df.columns == schemas.CUSTOMERS.columns
    assert collect_sorted_tuples(df, "customer_id", "phone", "credit_score") == [
        (7, "0812", None)
    ]


def test_source_headers_are_mapped_to_schema_columns(spark, tmp_path):
    path = write(tmp_path / "churn.csv", "CustomerId,NumOfProducts,Exited\n5,2,1\n")
    df = read_extract(spark, path, schemas.CHURN)
    assert collect_sorted_tuples(df, "customer_id", "num_of_products", "exited") == [
        (5, 2, 1)
    ]


def test_header_error_reports_unknown_column(spark, tmp_path):
    path = write(tmp_path / "a.csv", "channel_id,colour\n1,red\n")
    with pytest.raises(HeaderError, match="colour"):
        read_csv(spark, path, schemas.CHANNELS)


@pytest.mark.parametrize(
    "second_file",
    ["channel_id,description\n1,a,b\n", "channel_id,description\none,a\n"],
    ids=["surplus field", "no number"],
)
def test_malformed_file_leaves_staging_table_unchanged(spark, tmp_path, second_file):
    write(tmp_path / "in/a.csv", "channel_id,description\n1,fine\n")
    stage_csv(spark, f"{tmp_path}/in", schemas.CHANNELS, str(tmp_path))
    write(tmp_path / "in/b.csv", second_file)
    with pytest.raises(Exception, match="FAILED_READ_FILE|not a valid bigint"):
        stage_csv(spark, f"{tmp_path}/in", schemas.CHANNELS, str(tmp_path))
    staged_df = read_extract(spark, str(tmp_path), schemas.CHANNELS)
    assert collect_sorted_tuples(staged_df, "description") == [("fine",)]


def test_null_tokens_are_configurable_and_match_exactly(spark, tmp_path):
    path = write(
        tmp_path / "a.csv", 'channel_id,description\n1,"NA"\n2, NA\n3,""\n4,na\n5,?\n'
    )

    def get_staged_descriptions(*csv_format):
        df = stage_csv(spark, path, schemas.CHANNELS, str(tmp_path), *csv_format)
        return [
            text for _, text in collect_sorted_tuples(df, "channel_id", "description")
        ]

    assert get_staged_descriptions() == [None, " NA", None, "na", "?"]
    assert get_staged_descriptions(CsvFormat(["?"])) == ["NA", " NA", "", "na", None]


def test_feed_staging_numbers_lines_and_quarantines_malformed_records(spark, tmp_path):
    header = "TransactionID,IP Address\n"
    write(tmp_path / "in/a_2025-01-02.csv", f"{header}T1,N/A\nT4,10.0.0.4,x\nT5\n")
    write(tmp_path / "in/b_2025-01-01.csv", f'{header}T2,"two,\nlines"\nT1,10.0.0.1\n')
    first_date = date(2025, 1, 1)
    second_date = date(2025, 1, 2)

    summary_df = stage_feed(spark, f"{tmp_path}/in", str(tmp_path))
    assert collect_sorted_tuples(summary_df) == [
        (first_date, 2, 0, 2, 28),
        (second_date, 3, 2, 1, 15),
    ]
    feed_df = read_extract(spark, str(tmp_path), schemas.FEED)
    assert collect_sorted_tuples(
        feed_df, "line_no", "file_date", "transaction_id", "ip_address"
    ) == [
        (1, first_date, "T2", "two,\nlines"),
        (2, first_date, "T1", "10.0.0.1"),
        (3, second_date, "T1", None),
    ]
    malformed_df = Table(spark, f"{tmp_path}/malformed/trx_raw").read()
    assert collect_sorted_tuples(malformed_df) == [
        (4, second_date, "T4,10.0.0.4,x"),
        (5, second_date, "T5"),
    ]


@pytest.fixture
def tiny_splits(spark):
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", 2_000):
        yield


def test_file_without_multiline_fields_is_split_across_partitions(
    spark, tmp_path, tiny_splits
):
    path = write(
        tmp_path / "a.csv", "channel_id,description\r\n" + '1,"a ""b"", c"\r\n' * 2_000
    )
    df = read_csv(spark, path, schemas.CHANNELS, CsvFormat(line_breaks=False))
    assert collect_sorted_tuples(df, "description") == [('a "b", c',)] * 2_000
    assert len(set(collect_sorted_tuples(df.select(F.spark_partition_id())))) > 1


@pytest.mark.parametrize("lines", [1, 2_000])
def test_whitespace_line_handling_is_independent_of_file_size(
    spark, tmp_path, tiny_splits, lines
):
    path = write(
        tmp_path / "a.csv", "channel_id,description\n" + "1,a\n" * lines + "  \n2,b\n"
    )
    splittable_df = read_csv(
        spark, path, schemas.CHANNELS, CsvFormat(line_breaks=False)
    )
    assert len(splittable_df.collect()) == lines + 1
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, path, schemas.CHANNELS).collect()


@pytest.mark.parametrize("line_breaks", [True, False])
def test_header_and_line_ending_are_detected_per_file(spark, tmp_path, line_breaks):
    write(tmp_path / "a.csv", "channel_id,description\n1,2\n")
    write(tmp_path / "sub/b [1] 5%.csv", '"description",channel_id\r\n3,4\r\n')
    write(tmp_path / "empty.csv", "")
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"channel_id\n5"))
    df = read_csv(
        spark, str(tmp_path), schemas.CHANNELS, CsvFormat(line_breaks=line_breaks)
    )
    assert collect_sorted_tuples(df, "channel_id", "description") == [
        (1, "2"),
        (4, "3"),
        (5, None),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_line_endings_in_quoted_fields_are_preserved(
    spark, tmp_path, tiny_splits, line_end
):
    rng = random.Random(0)
    fragments = ['"', ",", "\n", "\r\n", "\\", " ", "a", "é😀", "\n\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(1_500)]
    texts.append("a field longer than a split\n" * 300)
    rows = [
        (channel_id, text, rng.choice(texts)) for channel_id, text in enumerate(texts)
    ]
    columns = ["channel_id", "channel_name", "description"]
    for name, file_rows in [("a.csv", rows[:20]), ("b.csv", rows[20:])]:
        with open(tmp_path / name, "w", encoding="utf-8-sig", newline="") as file:
            writer = csv.writer(
                file, quoting=csv.QUOTE_NONNUMERIC, lineterminator=line_end
            )
            writer.writerows([columns, *file_rows])
    assert (
        collect_sorted_tuples(
            read_csv(spark, str(tmp_path), schemas.CHANNELS), *columns
        )
        == rows
    )


def test_unescaped_quotes_do_not_merge_records(spark, tmp_path, tiny_splits):
    body = '1,5" screen\n' + "2,plain\n" * 500 + '3,7" screen\n4,"two\nlines"\n'
    path = write(tmp_path / "a.csv", f"channel_id,description\n{body}")
    assert collect_sorted_tuples(
        read_csv(spark, path, schemas.CHANNELS), "channel_id", "description"
    ) == [
        (1, '5" screen'),
        *[(2, "plain")] * 500,
        (3, '7" screen'),
        (4, "two\nlines"),
    ]


def test_extra_field_in_large_multiline_file_raises(spark, tmp_path, tiny_splits):
    path = write(
        tmp_path / "a.csv", "channel_id,description\n" + '1,"a\nb"\n' * 500 + "2,a,b\n"
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_csv(spark, path, schemas.CHANNELS).collect()


def test_large_multiline_feed_preserves_record_order(spark, tmp_path, tiny_splits):
    locations = [
        f"{line_no}\nx" if line_no % 3 else str(line_no) for line_no in range(1, 1_501)
    ]
    body = "".join(f'T1,"{location}",\n' for location in locations) + 'T2,"a\nb",,x\n'
    path = write(
        tmp_path / "in/2025-01-01.csv", f"TransactionID,Location,IP Address\n{body}"
    )
    stage_feed(spark, path, str(tmp_path), CsvFormat())
    feed_df = read_extract(spark, str(tmp_path), schemas.FEED)
    expected = [
        (line_no, location, None) for line_no, location in enumerate(locations, 1)
    ]
    assert (
        collect_sorted_tuples(feed_df, "line_no", "location", "ip_address") == expected
    )
    malformed_df = Table(spark, f"{tmp_path}/malformed/trx_raw").read()
    assert collect_sorted_tuples(malformed_df) == [
        (1_501, date(2025, 1, 1), 'T2,"a\nb",,x')
    ]


@pytest.mark.parametrize("as_parquet", [False, True])
def test_source_dates_and_timestamps_are_staged_in_iso_format(
    spark, tmp_path, as_parquet
):
    body = "1,31/12/2024,3/10/2024 2:30\n2,2024-1-2,2024-01-02 03:04:05\n3,30/02/2024,soon\n4,,\n"
    path = write(
        tmp_path / "a.csv", f"transaction_id,transaction_date,transaction_at\n{body}"
    )
    if as_parquet:
        read_csv(spark, path, schemas.TRANSACTIONS).write.parquet(
            path := f"{tmp_path}/a.parquet"
        )
    date_formats = [DateFormat("sender", "dd/MM/yyyy", "M/d/yyyy H:mm")]
    df = Warehouse(spark, path, date_forms=date_formats).staged(schemas.TRANSACTIONS)
    assert collect_sorted_tuples(
        df, "transaction_id", "transaction_date", "transaction_at"
    ) == [
        (1, "2024-12-31", "2024-03-10 02:30:00"),
        (2, "2024-1-2", "2024-01-02 03:04:05"),
        (3, "30/02/2024", "soon"),
        (4, None, None),
    ]


def test_feed_preserves_record_order_across_file_splits(spark, tmp_path, tiny_splits):
    body = "".join(f"T{line_no % 7},{line_no}\n" for line_no in range(1, 3_001))
    path = write(tmp_path / "feed.csv", f"TransactionID,Location\n{body}")
    feed_df = read_extract(spark, path, schemas.FEED, CsvFormat(line_breaks=False))
    assert collect_sorted_tuples(feed_df, "line_no", "location") == [
        (n, str(n)) for n in range(1, 3_001)
    ]


def test_direct_feed_load_raises_on_malformed_lines(spark, tmp_path):
    path = write(tmp_path / "feed.csv", "TransactionID,Location\nT1,here,x\n")
    with pytest.raises(Exception, match="Malformed feed line: T1,here,x"):
        Warehouse(spark, path).feed.collect()
