"""Results and counts must not change when tasks fail after processing rows and are retried."""

from pyspark import TaskContext
from pyspark.sql import functions as F

from bankmart import Warehouse
from bankmart.clock import YEAR_END_CLOSE
from bankmart.operators.joins import join_dimensions
from bankmart.operators.ordering import add_running_aggregates
from bankmart.plans.loads import load_table
from bankmart.plans.targets import DIM_FRAUDS
from tests.support import collect_sorted_tuples


def inject_task_failure_once(df):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise SystemError("executor lost")

    return df.mapInArrow(fail_on_first_attempt, df.schema)


def test_load_report_and_output_are_unchanged_by_task_retries(spark, extracts, folder):
    staged_df = Warehouse(spark, extracts).staged(DIM_FRAUDS.extract)

    def run_load(source_df):
        report = load_table(DIM_FRAUDS, source_df, folder, YEAR_END_CLOSE)
        quarantine = DIM_FRAUDS.findings(spark, folder, "quarantine")
        return (
            report,
            collect_sorted_tuples(DIM_FRAUDS.table(spark, folder).read()),
            collect_sorted_tuples(quarantine.read()),
        )

    assert run_load(inject_task_failure_once(staged_df)) == run_load(staged_df)


def test_salted_join_and_running_aggregates_are_unchanged_by_task_retries(
    spark, without_broadcasts
):
    skewed_df = spark.range(3_000).withColumn(
        "key", F.expr("if(id % 2 = 0, 0, id % 50)")
    )
    weights_df = spark.range(50).selectExpr("id AS key", "id + 1 AS weight")

    def run_operators(source_df):
        joined_df = join_dimensions(source_df, {"key": weights_df})
        return collect_sorted_tuples(
            add_running_aggregates(
                joined_df, ["key"], ["id"], {"before": F.col("weight")}
            )
        )

    assert run_operators(inject_task_failure_once(skewed_df)) == run_operators(
        skewed_df
    )
