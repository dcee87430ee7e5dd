"""Transform staged extracts into warehouse rows. This module does not read or write tables.

Most tables use the same cleaning steps, which take one shuffle: drop rows with a null key or an
unparseable value, deduplicate by keeping the row that sorts first per key, and cast the columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart import schemas
from bankmart.clock import Clock
from bankmart.functions import labels
from bankmart.functions.dates import age_years, calendar_columns, date_key
from bankmart.functions.parsing import (
    any_unparseable,
    cast_lenient,
    cast_validated,
    is_unparseable,
    number_flag,
    text_flag,
)
from bankmart.operators.dedupe import keep_first, deduplicate_by_key
from bankmart.operators.integrity import violation_reasons
from bankmart.operators.ordering import add_row_numbers
from bankmart.schemas import Extract


def cast_failure_flags(extract: Extract) -> dict[str, Column]:
    """Map each column that needs casting to a condition that is true when the cast fails."""
    return {
        name: is_unparseable(name, dtype) for name, dtype in extract.conversions.items()
    }


def filter_valid_rows(staged: DataFrame, extract: Extract) -> DataFrame:
    """Return rows with a non-null key and no unparseable values, without casting them."""
    return staged.filter(
        F.isnotnull(extract.key) & ~any_unparseable(extract.conversions)
    )


def filter_invalid_rows(staged: DataFrame, extract: Extract) -> DataFrame:
    """Return rows with a non-null key and at least one unparseable value."""
    return staged.filter(
        F.isnotnull(extract.key) & any_unparseable(extract.conversions)
    )


def build_quarantine_rows(staged: DataFrame, extract: Extract) -> DataFrame:
    """Return invalid rows with their staged values and a quarantine ``reason``."""
    conditions = {
        f"unreadable {name}": cast_failed
        for name, cast_failed in cast_failure_flags(extract).items()
    }
    return filter_invalid_rows(staged, extract).withColumn(
        "reason", violation_reasons(conditions)
    )


def convert(valid_df: DataFrame, extract: Extract) -> DataFrame:
    """Cast validated rows to their warehouse types."""
    casts = {
        name: cast_validated(name, dtype) for name, dtype in extract.conversions.items()
    }
    flags = {name: text_flag(name) for name in extract.flags}
    return valid_df.withColumns({**casts, **flags})


def cast_valid_rows(staged: DataFrame, extract: Extract) -> DataFrame:
    """Return all valid rows cast to their warehouse types, without deduplicating."""
    return convert(filter_valid_rows(staged, extract), extract)


def _deduplicate_valid_rows(staged: DataFrame, extract: Extract) -> DataFrame:
    return deduplicate_by_key(
        filter_valid_rows(staged, extract), extract.key, extract.columns
    )


def _clean(staged: DataFrame, extract: Extract) -> DataFrame:
    return convert(_deduplicate_valid_rows(staged, extract), extract)


def dim_branches(staged: DataFrame) -> DataFrame:
    """Return one row per branch, deriving its type from the code since the staged type is stale."""
    branch_type = labels.branch_type("branch_code")
    return _clean(staged, schemas.BRANCHES).withColumn("branch_type", branch_type)


def dim_channels(staged: DataFrame) -> DataFrame:
    """Return one row per channel. Each derived column uses staged values, not recomputed ones."""
    return _deduplicate_valid_rows(staged, schemas.CHANNELS).withColumns(
        {
            "channel_code": labels.channel_code("channel_name"),
            "channel_category": labels.channel_category("channel_code"),
            "is_digital": labels.is_digital("channel_category"),
        }
    )


def dim_dates(staged: DataFrame) -> DataFrame:
    """Return one row per staged date, derived from the date alone, so ``is_holiday`` is false."""
    date_col = cast_lenient("full_date", schemas.DATE).alias("day")
    dates_df = staged.select(date_col).dropna().distinct()
    return dates_df.select(*calendar_columns("day"), F.lit(False).alias("is_holiday"))


def dim_customers(staged: DataFrame, clock: Clock) -> DataFrame:
    """Return one row per customer, with age on the as-of date, credit band and salary band."""
    return _clean(staged, schemas.CUSTOMERS).withColumns(
        {
            "age": age_years("birth_date", clock.as_of),
            "credit_score_segment": labels.credit_band("credit_score"),
            "salary_segment": labels.salary_band("estimated_salary"),
        }
    )


def dim_accounts(staged: DataFrame) -> DataFrame:
    """Return one row per account, deriving the account type from the product name."""
    account_type = labels.account_type("product_name")
    return _clean(staged, schemas.ACCOUNTS).withColumn("account_type", account_type)


def convert_to_facts(valid_df: DataFrame) -> DataFrame:
    """Cast validated transactions to the fact table's types and add the date key."""
    columns = list(valid_df.columns)
    columns.insert(columns.index("transaction_date"), "transaction_date_id")
    typed_df = convert(valid_df, schemas.TRANSACTIONS)
    return typed_df.withColumn(
        "transaction_date_id", date_key("transaction_date")
    ).selectExpr(columns)


def fact_transactions(staged: DataFrame) -> DataFrame:
    """Return one row per transaction, deriving the date key from the booking date."""
    return convert_to_facts(_deduplicate_valid_rows(staged, schemas.TRANSACTIONS))


def select_leading_fact_columns(staged: DataFrame, last_column: str) -> DataFrame:
    """Return deduplicated facts with the columns up to and including ``last_column``.

    Later columns only break ties between duplicates that match on all selected columns. They can
    be pruned before the shuffle, which the optimizer cannot infer.
    """
    extract = schemas.TRANSACTIONS
    end_index = extract.columns.index(last_column) + 1
    deduped_df = deduplicate_by_key(
        filter_valid_rows(staged, extract), extract.key, extract.columns[:end_index]
    )
    return convert_to_facts(deduped_df).drop(*extract.columns[end_index:])


def build_fraud_alerts(staged: DataFrame) -> DataFrame:
    """Return one alert per transaction, confirmed or not, classified by its unrounded score."""
    fraud_level = labels.fraud_level("fraud_score")
    alerts_df = _deduplicate_valid_rows(staged, schemas.FRAUDS).withColumn(
        "fraud_level", fraud_level
    )
    return convert(alerts_df, schemas.FRAUDS).select(
        "transaction_id",
        "transaction_code",
        "is_fraud",
        "fraud_type",
        "fraud_score",
        "fraud_level",
        "flagged_at",
    )


def dim_frauds(staged: DataFrame) -> DataFrame:
    """Return alerts with ``fraud_id``, a gapless surrogate key ordered by ``transaction_id``."""
    alerts_df = build_fraud_alerts(staged)
    return add_row_numbers(alerts_df, ["transaction_id"], "fraud_id").select(
        "fraud_id", *alerts_df.columns
    )


def churn_clean(staged: DataFrame) -> DataFrame:
    """Return one churn row per customer, with boolean flags and age, balance and credit bands."""
    flag_columns = ("has_cr_card", "is_active_member", "exited")
    derived_columns = {
        **{name: number_flag(name) for name in flag_columns},
        "age_group": labels.age_group("age"),
        "balance_segment": labels.balance_band("balance"),
        "credit_score_segment": labels.credit_band("credit_score"),
    }
    return (
        _deduplicate_valid_rows(staged, schemas.CHURN)
        .drop("row_number")
        .withColumns(derived_columns)
    )


def convert_feed(lines: DataFrame) -> DataFrame:
    """Cast feed columns leniently: unparseable values become null and no rows are dropped."""
    conversions = schemas.FEED.conversions.items()
    return lines.withColumns(
        {name: cast_lenient(name, dtype) for name, dtype in conversions}
    )


def trx_clean(lines: DataFrame) -> DataFrame:
    """Keep the first feed line per transaction, even if a later one has fewer invalid values."""
    deduped_df = keep_first(
        lines.filter(F.isnotnull("transaction_id")), "transaction_id", ["line_no"]
    )
    return convert_feed(deduped_df.drop("line_no", "file_date"))
