"""Analysis of confirmed fraud: exposure, related account activity and audit sampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankmart.functions.dates import month_start, interval_seconds
from bankmart.functions.money import sum_money, ratio
from bankmart.operators.ordering import add_running_aggregates
from bankmart.operators.selection import sample_strata
from bankmart.schemas import MONEY_TOTAL


def with_fraud_label(
    facts: DataFrame, alerts: DataFrame, *alert_columns: str
) -> DataFrame:
    """Add a non-null ``is_fraud`` label and the given columns of confirmed alerts to the facts."""
    confirmed_frauds = alerts.filter("is_fraud").select(
        "transaction_id", "is_fraud", *alert_columns
    )
    return facts.join(confirmed_frauds, "transaction_id", "left").fillna(
        {"is_fraud": False}
    )


def compute_exposure(
    facts: DataFrame, alerts: DataFrame, branches: DataFrame, channels: DataFrame
) -> DataFrame:
    """Compute alert counts and confirmed fraud count, value and rate by month, region and channel."""
    is_fraud = F.col("is_fraud")
    counts = {
        "transaction_volume": F.count("*"),
        "alert_count": F.count(is_fraud),
        "fraud_count": F.count_if(is_fraud),
        "high_count": F.count_if(is_fraud & (F.col("fraud_level") == "HIGH")),
    }
    subtotals = (
        facts.join(alerts, "transaction_id", "left")
        .groupBy(
            month_start("transaction_date").alias("month_start"),
            "branch_id",
            "channel_id",
        )
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            F.sum(F.when(is_fraud, F.col("amount"))).alias("fraud_value"),
        )
    )
    return (
        subtotals.join(branches.select("branch_id", "region"), "branch_id", "left")
        .join(channels.select("channel_id", "channel_name"), "channel_id", "left")
        .groupBy("month_start", "region", "channel_name")
        .agg(
            *[F.sum(name).alias(name) for name in counts],
            F.zeroifnull(sum_money("fraud_value")).alias("fraud_value"),
        )
        .withColumn(
            "fraud_rate", ratio(F.col("fraud_count"), F.col("transaction_volume"))
        )
    )


def evaluate_thresholds(alerts: DataFrame) -> DataFrame:
    """Compute precision and recall for alerts at or above each score threshold, in steps of 0.01.

    The score's data type allows at most 2,000 thresholds, which bounds the unpartitioned window.
    """
    score_buckets = (
        alerts.filter(F.isnotnull("fraud_score"))
        .groupBy(F.floor("fraud_score", 2).alias("threshold"))
        .agg(F.count("*").alias("alerts"), F.count_if("is_fraud").alias("frauds"))
    )
    cumulative_window = Window.orderBy(F.desc("threshold"))
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    alerts_reviewed = F.sum("alerts").over(cumulative_window)
    true_positives = F.sum("frauds").over(cumulative_window)
    return score_buckets.select(
        "threshold",
        alerts_reviewed.alias("alerts_reviewed"),
        true_positives.alias("frauds_caught"),
        ratio(true_positives, alerts_reviewed).alias("precision"),
        ratio(true_positives, F.sum("frauds").over(full_window)).alias("recall"),
    )


def summarize_lookback_activity(
    facts: DataFrame, alerts: DataFrame, lookback_hours: int = 168
) -> DataFrame:
    """Summarize account activity in the hours before each confirmed fraud and until its alert.

    A range join would pair each fraud with every transaction on its account. Instead, each fraud
    adds four boundary markers (``probe`` rows) to the account's timeline. The difference between
    the running totals at two markers gives the activity in that interval.
    """
    event_time = F.col("transaction_at")
    # Tie-breakers that sort markers before or after transactions with the same timestamp.
    before_order = 0
    transaction_order = 1
    after_order = 2
    markers = {
        "lookback": (
            event_time - interval_seconds(lookback_hours * 3600),
            before_order,
        ),
        "before": (event_time, before_order),
        "after": (event_time, after_order),
        "flagged": (F.greatest(event_time, "flagged_at"), after_order),
    }

    def build_event(
        marker_name: str | None, timestamp: Column, sort_order: int
    ) -> Column:
        return F.struct(
            F.lit(marker_name).alias("probe"),
            timestamp.alias("at"),
            F.lit(sort_order).alias("side"),
        )

    transaction_event = build_event(None, event_time, transaction_order)
    fraud_events = F.array(
        transaction_event,
        *[build_event(name, *position) for name, position in markers.items()],
    )
    events = F.when(F.col("is_fraud"), fraud_events).otherwise(
        F.array(transaction_event)
    )
    timeline = (
        with_fraud_label(
            facts.dropna(subset=["account_id", "transaction_at"]), alerts, "flagged_at"
        )
        .select(
            "account_id", "transaction_id", "amount", "flagged_at", F.inline(events)
        )
        .filter(F.isnotnull("flagged_at") | ~F.col("probe").eqNullSafe("flagged"))
        .drop("flagged_at")
    )
    is_transaction = F.isnull("probe")
    marker_totals = add_running_aggregates(
        timeline,
        ["account_id"],
        ["at", "side", "transaction_id"],
        totals={
            "count": F.when(is_transaction, 1),
            "value": F.when(is_transaction, F.col("amount")),
        },
        latest={"latest_id": F.when(is_transaction, F.col("transaction_id"))},
    ).filter(~is_transaction)

    def get_at_marker(measure: Column, marker_name: str) -> Column:
        return F.max(F.when(F.col("probe") == marker_name, measure))

    running_count = F.col("count")
    running_value = F.col("value").cast(MONEY_TOTAL)
    prior_value = get_at_marker(running_value, "before") - get_at_marker(
        running_value, "lookback"
    )
    return marker_totals.groupBy("transaction_id", "account_id").agg(
        (
            get_at_marker(running_count, "before")
            - get_at_marker(running_count, "lookback")
        ).alias("prior_count"),
        prior_value.cast(MONEY_TOTAL).alias("prior_value"),
        get_at_marker(F.col("latest_id"), "before").alias("previous_transaction_id"),
        (
            get_at_marker(running_count, "flagged")
            - get_at_marker(running_count, "after")
        ).alias("count_until_flagged"),
    )


def draw_audit_sample(
    facts: DataFrame, alerts: DataFrame, seed: int, one_in_n: int = 50
) -> DataFrame:
    """Sample all confirmed frauds and ``1 / one_in_n`` of each branch's other facts, rounded up.

    The stratified sample is deterministic for a given seed and input. ``sample_weight`` scales it
    back to the full table.
    """

    def compute_sample_size(stratum_size: Column) -> Column:
        return F.when(F.col("is_fraud"), stratum_size).otherwise(
            F.ceil(stratum_size / one_in_n)
        )

    columns = ["transaction_id", "branch_id", "is_fraud", "amount"]
    labeled_facts = with_fraud_label(facts, alerts).select(columns)
    sample = sample_strata(
        labeled_facts,
        ["branch_id", "is_fraud"],
        "transaction_id",
        compute_sample_size,
        seed,
    )
    weight = ratio(F.col("stratum_size"), F.col("quota")).alias("sample_weight")
    return sample.select(*columns, "stratum_size", weight)
