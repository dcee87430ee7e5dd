"""Derived tables: the date dimension, postings and the denormalized fact table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.functions.dates import calendar_columns
from bankmart.functions.money import is_active_account, signed_amount
from bankmart.operators.joins import join_dimensions
from bankmart.warehouse import Warehouse


def build_date_dimension(
    start_date: date, end_date: date, holidays_df: DataFrame
) -> DataFrame:
    """Build a contiguous date dimension, flagging the dates in ``holidays_df.holiday_date``."""
    offsets_df = holidays_df.sparkSession.range((end_date - start_date).days + 1)
    dates_df = offsets_df.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("day")
    )
    holiday_dates_df = holidays_df.select("holiday_date").distinct()
    return dates_df.join(
        holiday_dates_df, F.col("day") == F.col("holiday_date"), "left"
    ).select(*calendar_columns("day"), F.isnotnull("holiday_date").alias("is_holiday"))


def attribute_to_owners(
    facts_df: DataFrame, accounts_df: DataFrame, fact_keys_df: DataFrame | None = None
) -> DataFrame:
    """Return active accounts' transactions, attributed to the account's customer and branch."""
    owner = F.struct("customer_id", "branch_id")
    owners_df = accounts_df.filter(is_active_account()).select(
        "account_id", owner.alias("owner")
    )
    transactions_df = facts_df.select(
        "transaction_id",
        "account_id",
        "transaction_date",
        "amount",
        owner.alias("claimed"),
    )
    return join_dimensions(
        transactions_df, {"account_id": owners_df}, "inner", keys_like=fact_keys_df
    ).select(
        "transaction_id",
        "account_id",
        "owner.*",
        "transaction_date",
        "amount",
        (~F.equal_null("owner", "claimed")).alias("reattributed"),
    )


def derive_postings(facts_df: DataFrame) -> DataFrame:
    """Derive each transaction's code, reference number and resulting balance.

    Rows are computed independently; see the running ledger for cumulative balances.
    """
    reference_no = F.format_string(
        "REF%08d%08d", "transaction_date_id", "transaction_id"
    )
    return facts_df.select(
        "transaction_id",
        F.format_string("TRX%010d", "transaction_id").alias("transaction_code"),
        F.when(F.isnotnull("transaction_date_id"), reference_no).alias("reference_no"),
        "amount",
        "balance_before",
        (F.col("balance_before") + signed_amount()).alias("balance_after"),
    )


def denormalize_transactions(warehouse: Warehouse) -> DataFrame:
    """Join every fact to the dimension attributes analysts filter on; unmatched keys give nulls."""
    fact_columns = [
        "transaction_id",
        "transaction_date",
        "transaction_type",
        "status",
        "amount",
    ]
    dates_df = warehouse.dates.withColumnRenamed("date_id", "transaction_date_id")
    dimension_specs = {
        "transaction_date_id": (dates_df, ["day_name", "is_weekend"]),
        "customer_id": (warehouse.customers, ["segment", "credit_score_segment"]),
        "account_id": (
            warehouse.accounts,
            ["product_name", "account_type", "currency"],
        ),
        "branch_id": (warehouse.branches, ["branch_name", "region"]),
        "channel_id": (warehouse.channels, ["channel_name", "is_digital"]),
    }
    dimensions = {
        key: df.select(key, *columns) for key, (df, columns) in dimension_specs.items()
    }
    alerts_df = warehouse.alerts.select("transaction_id", "is_fraud", "fraud_level")
    facts_df = warehouse.movements.select(*fact_columns, *dimension_specs).join(
        alerts_df, "transaction_id", "left"
    )
    return join_dimensions(facts_df, dimensions, keys_like=warehouse.fact_keys).select(
        *fact_columns,
        *[name for _, columns in dimension_specs.values() for name in columns],
        F.col("is_fraud").eqNullSafe(True).alias("is_fraud"),
        "fraud_level",
    )
