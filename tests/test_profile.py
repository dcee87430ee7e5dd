"""Column profiling must stay exact as its task count scales with table size."""

import pytest

from bankmart.quality import extracts
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize("rows", [300, 900])
def test_profile_parallelism_scales_with_row_count(spark, monkeypatch, rows):
    monkeypatch.setattr(extracts, "PROFILED_VALUES_PER_TASK", 100, raising=False)
    columns = ["id", "'same' AS constant", "string(NULL) AS missing"]
    staged_df = spark.range(rows, numPartitions=1).selectExpr(columns)
    sc = spark.sparkContext
    job_group = f"profile of {rows} rows"
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        actual = collect_sorted_tuples(extracts.profile(staged_df))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert actual == [
        ("constant", 0, 1, 4, "same", rows),
        ("id", 0, rows, 3, "0", 1),
        ("missing", rows, 0, None, None, 0),
    ]
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = filter(
        None,
        map(
            tracker.getStageInfo,
            {stage_id for job in jobs for stage_id in job.stageIds},
        ),
    )
    min_tasks = rows * len(columns) / 100
    # Three stages: pre-aggregate by value, sum the partial counts, and summarise each column.
    assert sum(stage.numCompletedTasks >= min_tasks for stage in stages) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
