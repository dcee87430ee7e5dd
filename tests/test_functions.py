"""Edge-case tests for the column functions, with hand-written expected values."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bankmart.functions import dates, labels, money, parsing
from tests.support import make_dataframe, collect_sorted_tuples


def evaluate_rule(spark, rule, input_type, inputs):
    df = make_dataframe(spark, f"place int, value {input_type}", enumerate(inputs))
    return [
        result for _, result in collect_sorted_tuples(df.select("place", rule("value")))
    ]


# The malformed strings are synthetic test data.
CONVERSION_CASES = {
    "date": {
        "2024-01-05": date(2024, 1, 5),
        " 2024-1-5  ": date(2024, 1, 5),
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            ["2023-02-29", "2023", "31/12/2024", "2024-01-05 10:00:00", "0000-01-01"]
        ),
        **dict.fromkeys(["2024-01-05\n", "\t2024-01-05", "24-01-05", "", None]),
    },
    "timestamp_ntz": {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        " 2024-01-05T23:59:59.25 ": datetime(2024, 1, 5, 23, 59, 59, 250_000),
        **dict.fromkeys(
            ["2024-01-05", "2024-01-05 24:00:00", "2024-01-05 10:00:00Z", ""]
        ),
        **dict.fromkeys(
            ["2024-1-5 10:00:00", "2024-01-05 10:00:00.1234567", "2024-01-05 10:00"]
        ),
    },
    "decimal(18,2)": {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        " +5. ": Decimal("5.00"),
        ".5": Decimal("0.50"),
        "9999999999999999.994": Decimal("9999999999999999.99"),
        **dict.fromkeys(
            ["9999999999999999.995", "9" * 50, "1e3", "12.500,00", "٣", ".", "NaN"]
        ),
    },
    "smallint": {
        "25": 25,
        " 25.00 ": 25,
        "-32768": -32768,
        **dict.fromkeys(["25.5", "25." + "0" * 40 + "1", "70000", "abc", ""]),
    },
}


@pytest.mark.parametrize("sql_type", CONVERSION_CASES)
def test_lenient_cast(spark, sql_type):
    cases = CONVERSION_CASES[sql_type]
    results = evaluate_rule(
        spark, lambda column: parsing.cast_lenient(column, sql_type), "string", cases
    )
    assert dict(zip(cases, results)) == cases


def test_any_unparseable_matches_per_column_checks(spark):
    df = spark.range(2 * 14 * 33 * 8).selectExpr(
        "format_string('%d-%02d-%02d', 2023 + id % 2, id div 2 % 14, id div 28 % 33) AS day",
        "format_string('%s %02d:%02d:%02d', day, id % 25, 50 + id % 11, 48 + id % 13) AS time",
        "repeat('9', id % 17) || '.999' AS amount",
    )
    conversions = {"day": "date", "time": "timestamp_ntz", "amount": "decimal(18,2)"}
    for column_types in [
        conversions,
        *({name: sql_type} for name, sql_type in conversions.items()),
    ]:
        expected = F.array_max(
            F.array([parsing.is_unparseable(*item) for item in column_types.items()])
        )
        comparison_df = df.select(
            parsing.any_unparseable(column_types), expected
        ).distinct()
        assert collect_sorted_tuples(comparison_df) == [(False, False), (True, True)]


def test_strict_cast_preserves_nulls_and_reports_invalid_value(spark):
    def cast_to_date(column):
        return parsing.cast_strict(column, "date")

    assert evaluate_rule(spark, cast_to_date, "string", ["2024-1-5", None]) == [
        date(2024, 1, 5),
        None,
    ]
    with pytest.raises(Exception, match="value is not a valid date: 2023-02-30"):
        evaluate_rule(spark, cast_to_date, "string", ["2023-02-30"])


RULE_CASES = [
    (
        parsing.text_flag,
        "string",
        {
            "True": True,
            "TRUE": True,
            **dict.fromkeys(["1", "yes", " true", "true\n", None], False),
        },
    ),
    (parsing.number_flag, "smallint", {0: False, 1: True, -1: True, None: None}),
    (
        labels.credit_band,
        "smallint",
        {
            579: "Poor",
            580: "Fair",
            669: "Fair",
            670: "Good",
            740: "Very Good",
            799: "Very Good",
        }
        | {800: "Exceptional", None: "Exceptional"},
    ),
    (
        labels.salary_band,
        "decimal(18,2)",
        {"4999999.99": "Low", 5_000_000: "Lower Middle", 15_000_000: "Middle"}
        | {30_000_000: "Upper Middle", 50_000_000: "High", None: "High"},
    ),
    (
        labels.age_group,
        "smallint",
        {
            29: "Young",
            30: "Middle",
            45: "Middle",
            46: "Senior",
            60: "Senior",
            61: "Elder",
        }
        | {None: "Elder"},
    ),
    (
        labels.balance_band,
        "decimal(18,2)",
        {-1: "Low", 0: "Zero", 50_000: "Medium", 100_000: "High", 150_000: "Very High"}
        | {None: "Very High"},
    ),
    (
        labels.fraud_level,
        "string",
        {
            "0.7499": "LOW",
            " .75 ": "MEDIUM",
            "0.89996": "MEDIUM",
            "0.8" + "9" * 45: "MEDIUM",
        }
        | {"0.90": "HIGH", "1": "HIGH", "-0.95": "LOW", None: "LOW"},
    ),
    (
        labels.account_type,
        "string",
        {"Giro Tabungan": "TABUNGAN", "Giro Deposito": "DEPOSITO", "Giro": "GIRO"}
        | {"tabungan": "NULL", None: "NULL"},
    ),
    (
        labels.branch_type,
        "string",
        {
            "KK-KCU": "KCU",
            "KCP-KK01": "KK",
            "KCP-01": "KCP",
            "kcu": "NULL",
            None: "NULL",
        },
    ),
    (
        labels.channel_code,
        "string",
        {
            "Teller": "TELLER",
            "Call Center / IVR,DIGITAL": "CS",
            "Call Center / IVR": "NULL",
        },
    ),
    (
        labels.channel_category,
        "string",
        {"EDC": "PHYSICAL", "CS": "DIGITAL", "mb": None},
    ),
    (labels.is_digital, "string", {"DIGITAL": True, "digital": False, None: False}),
]


@pytest.mark.parametrize(
    "rule, input_type, cases", RULE_CASES, ids=[r.__name__ for r, *_ in RULE_CASES]
)
def test_rule(spark, rule, input_type, cases):
    assert dict(zip(cases, evaluate_rule(spark, rule, input_type, cases))) == cases


@pytest.mark.parametrize(
    "as_of, ages",
    [(date(2023, 2, 28), [22, 0, -1, None]), (date(2023, 3, 1), [23, 0, -1, None])],
)
def test_age_in_years_truncates_toward_zero(spark, as_of, ages):
    birth_dates = ["2000-02-29", "2023-12-31", "2024-12-31", None]
    assert (
        evaluate_rule(
            spark, lambda column: dates.age_years(column, as_of), "date", birth_dates
        )
        == ages
    )


def test_january_first_can_fall_in_last_iso_week_of_previous_year(spark):
    [calendar_row] = evaluate_rule(
        spark, lambda d: F.struct(dates.calendar_columns(d)), "date", ["2023-01-01"]
    )
    assert calendar_row == (
        20230101,
        date(2023, 1, 1),
        2023,
        1,
        1,
        "Januari",
        52,
        1,
        7,
        "Minggu",
        True,
    )


def test_timestamps_are_not_shifted_in_session_timezone_dst_gap(spark):
    timestamps = ["2024-03-10 02:30:00.000001", "1969-12-31 23:59:59.5"]
    expected_hours = [datetime(2024, 3, 10, 2), datetime(1969, 12, 31, 23)]
    assert (
        evaluate_rule(spark, dates.hour_start, "timestamp_ntz", timestamps)
        == expected_hours
    )
    micros = evaluate_rule(spark, dates.epoch_micros, "timestamp_ntz", timestamps)
    assert micros == [1_710_037_800_000_001, -500_000]


def test_growth_is_null_when_previous_value_is_zero_or_null(spark):
    def growth_to_150(previous_col):
        return money.growth_percentage(F.lit(Decimal(150)), F.col(previous_col))

    assert evaluate_rule(spark, growth_to_150, "decimal(28,2)", [100, 0, None]) == [
        50.0,
        None,
        None,
    ]
