"""Sign-off checks for a delivered extract: control totals, version conflicts and data drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.functions.dates import month_start
from bankmart.functions.money import sum_money
from bankmart.functions.parsing import any_unparseable, cast_lenient
from bankmart.operators.integrity import find_duplicate_values
from bankmart.operators.joins import join_dimensions
from bankmart.plans.transforms import select_leading_fact_columns, cast_valid_rows
from bankmart.schemas import DATE, MONEY, TRANSACTIONS, Extract

CUSTOMER_ATTRIBUTES = (
    "gender",
    "segment",
    "job_segment",
    "province",
    "branch_id",
    "is_active",
    "credit_score_segment",
    "salary_segment",
)


def compute_control_totals(staged: DataFrame) -> DataFrame:
    """Total a transaction extract's rows and parseable amounts by booking month and ``fate``.

    Each row is ``LOADED``, ``SUPERSEDED`` by another version, ``QUARANTINED`` or ``KEYLESS``, so
    the totals reconcile with the source. Superseded totals are valid rows minus loaded rows,
    because ranking would shuffle all versions of an id into one task.
    """
    load_status = (
        F.when(F.isnull(TRANSACTIONS.key), "KEYLESS")
        .when(any_unparseable(TRANSACTIONS.conversions), "QUARANTINED")
        .otherwise("SUPERSEDED")
    )
    delivered = staged.select(
        cast_lenient("transaction_date", DATE),
        cast_lenient("amount", MONEY),
        load_status,
        F.lit(1),
    )
    loaded = select_leading_fact_columns(staged, "amount").selectExpr(
        "transaction_date",
        "amount",
        "stack(2, 'LOADED', 1, 'SUPERSEDED', -1) AS (fate, sign)",
    )
    total_amount = F.zeroifnull(sum_money(F.col("amount") * F.col("sign")))
    return (
        loaded.union(delivered)
        .groupBy(month_start("transaction_date").alias("month_start"), "fate")
        .agg(F.sum("sign").alias("row_count"), total_amount.alias("total_amount"))
        .filter("row_count > 0")
    )


def version_conflicts(staged: DataFrame, extract: Extract) -> DataFrame:
    """Count, per column, the keys whose valid versions have conflicting values.

    ``only_conflict_keys`` counts the keys that conflict in that column alone. Values are compared
    after casting, so formatting differences are ignored. Null conflicts with any non-null value.
    """
    compared_columns = [name for name in extract.content_columns if name != extract.key]

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    duplicate_keys = find_duplicate_values(staged, extract.key)
    versions = cast_valid_rows(
        join_dimensions(staged, {extract.key: duplicate_keys}, "inner"), extract
    )
    conflicting_columns = F.array_compact(
        F.array([F.when(has_conflict(name), name) for name in compared_columns])
    )
    return (
        versions.groupBy(extract.key)
        .agg(conflicting_columns.alias("disputed"))
        .withColumn("column_name", F.explode("disputed"))
        .groupBy("column_name")
        .agg(
            F.count("*").alias("conflicting_keys"),
            F.count_if(F.size("disputed") == 1).alias("only_conflict_keys"),
            F.min(extract.key).alias("example_key"),
        )
    )


def measure_drift(
    baseline: DataFrame, current: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Count added and removed values and compute the population stability index per attribute.

    The index is the sum of ``(q - p) * ln(q / p)``, where p and q are each value's baseline and
    current proportions. Above roughly 0.1, suspect a source data issue rather than a real change in
    the customers. Counts are smoothed by adding 0.5, so a value missing from one side gives a
    finite term.
    """
    string_columns = [F.col(attribute).cast("string") for attribute in attributes]
    counts = (
        baseline.select(*string_columns, F.lit(False).alias("is_new"))
        .union(current.select(*string_columns, F.lit(True)))
        .unpivot("is_new", list(attributes), "trait", "trait_value")
        .groupBy("trait", "trait_value")
        .agg(
            F.count_if(~F.col("is_new")).alias("before"),
            F.count_if("is_new").alias("after"),
        )
    )
    baseline_count = F.col("before") + 0.5
    current_count = F.col("after") + 0.5

    # The dataset sizes cancel out of the log terms, so no extra pass is needed for proportions.
    def weighted_mean_log_ratio(weight: Column) -> Column:
        return F.sum(weight * F.log(current_count / baseline_count)) / F.sum(weight)

    return counts.groupBy("trait").agg(
        F.count("*").alias("distinct_values"),
        F.count_if(F.col("before") == 0).alias("new_values"),
        F.count_if(F.col("after") == 0).alias("vanished_values"),
        (
            weighted_mean_log_ratio(current_count)
            - weighted_mean_log_ratio(baseline_count)
        ).alias("stability_index"),
    )
