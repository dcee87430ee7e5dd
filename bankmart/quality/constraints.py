"""Unique and foreign key constraint checks on the cleaned rows of a warehouse table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.operators.integrity import find_missing_parent_keys, find_duplicate_values
from bankmart.operators.joins import join_dimensions
from bankmart.plans.targets import Target
from bankmart.runtime import union_all


def find_duplicate_account_numbers(accounts: DataFrame) -> DataFrame:
    """Return accounts with a duplicate number; ``holders`` counts the accounts sharing it."""
    account_numbers = accounts.select("account_id", "account_no")
    duplicates = join_dimensions(
        account_numbers,
        {"account_no": find_duplicate_values(account_numbers, "account_no")},
        "inner",
    )
    return duplicates.select("account_id", "account_no", "holders")


def find_orphan_keys(
    df: DataFrame, target: Target, parent_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each foreign key value that has no parent row, with its child row count."""
    return find_missing_parent_keys(df, parent_keys).select(
        F.lit(target.name).alias("child_table"), "*"
    )


def find_constraint_violations(
    df: DataFrame, target: Target, parent_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the foreign key and unique constraint violations of a table that has parents.

    The output columns are ``problem``, ``column_name``, ``value`` and ``occurrences``.
    """
    violations = [
        find_missing_parent_keys(df, parent_keys).select(
            F.lit("unknown parent"),
            "child_column",
            F.expr("string(missing_key)"),
            "child_rows",
        )
    ]
    for name in target.unique:
        violations.append(
            find_duplicate_values(df, name).select(
                F.lit("shared value"),
                F.lit(name),
                F.col(name).cast("string"),
                "holders",
            )
        )
    return union_all(
        violation_df.toDF("problem", "column_name", "value", "occurrences")
        for violation_df in violations
    )
