"""Unsupervised anomaly scoring for the transaction feed.

The score is a transaction's surprisal, in nats, under a count-based density model of the feed (see
Goldstein and Dengel, "Histogram-based outlier score", 2012). Amount, duration and logins are scored
by the frequency of their histogram bin across the feed; device and location by their frequency
within the account. The components are additive, so each score can be explained by feature.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.operators.joins import join_dimensions
from bankmart.runtime import checkpoint

BINS_PER_LOG_UNIT = 3
_BEHAVIOUR_COLUMNS = {"device": "device_id", "place": "location"}


def _safe_log(column: str) -> Column:
    """Return the signed ``log1p``, which is also defined for zero and negative values."""
    return F.signum(column) * F.log1p(F.abs(F.col(column).cast("double")))


def scores(feed: DataFrame) -> DataFrame:
    """Return each transaction's ``anomaly_score``, ``main_reason`` and five score components.

    Missing values contribute zero. Log amounts are centred on the account's mean log amount.
    """
    has_account = F.isnotnull("account_id")
    behaviour_keys = {
        name: F.when(has_account & F.isnotnull(column), F.struct("account_id", column))
        for name, column in _BEHAVIOUR_COLUMNS.items()
    }
    events = checkpoint(
        feed.select(
            "transaction_id",
            "account_id",
            *_BEHAVIOUR_COLUMNS.values(),
            _safe_log("transaction_amount").cast("decimal(8,4)").alias("amount"),
            _safe_log("transaction_duration").alias("duration"),
            _safe_log("login_attempts").alias("logins"),
        )
    ).withColumns(behaviour_keys)
    account_stats = events.groupBy("account_id").agg(
        F.avg("amount").alias("usual_amount"),
        *[F.count(n).alias(f"any_{n}") for n in behaviour_keys],
    )
    usage_counts = {
        name: events.groupBy(name).agg(F.count("*").alias(f"this_{name}"))
        for name in behaviour_keys
    }
    numeric_features = {
        "amount": F.col("amount") - F.col("usual_amount"),
        "duration": F.col("duration"),
        "logins": F.col("logins"),
    }
    binned_df = checkpoint(
        join_dimensions(events, {"account_id": account_stats, **usage_counts}).select(
            "transaction_id",
            "account_id",
            *[
                F.rint(col * BINS_PER_LOG_UNIT).cast("int").alias(n)
                for n, col in numeric_features.items()
            ],
            *[
                F.log(F.col(f"any_{name}") / F.col(f"this_{name}")).alias(name)
                for name in behaviour_keys
            ],
        )
    )
    surprisals = {
        **_compute_bin_surprisals(binned_df, list(numeric_features)),
        **{n: F.col(n) for n in behaviour_keys},
    }
    components = {
        f"{name}_surprisal": F.zeroifnull(value) for name, value in surprisals.items()
    }
    named_components = [
        F.struct(F.col(component).alias("size"), F.lit(name).alias("name"))
        for component, name in zip(components, surprisals)
    ]
    return binned_df.withColumns(components).select(
        "transaction_id",
        "account_id",
        sum(map(F.col, components)).alias("anomaly_score"),
        F.greatest(*named_components)["name"].alias("main_reason"),
        *components,
    )


def _compute_bin_surprisals(
    binned_df: DataFrame, features: list[str]
) -> dict[str, Column]:
    """Return each feature's surprisal by bin. Log scaling limits the bins to a few hundred."""
    unpivoted_df = binned_df.unpivot([], features, "measure", "bin")
    counts = unpivoted_df.dropna().groupBy("measure", "bin").count()
    histograms = {feature: {} for feature in features}
    for feature, bin_index, count in counts.collect():
        histograms[feature][bin_index] = count

    def lookup_surprisal(feature: str) -> Column:
        bin_counts = histograms[feature]
        surprisals = [
            math.log(sum(bin_counts.values()) / count) for count in bin_counts.values()
        ]
        surprisal_by_bin = F.map_from_arrays(
            F.lit(list(bin_counts)), F.lit(surprisals)
        ).cast("map<int, double>")
        return surprisal_by_bin[F.col(feature)]

    return {feature: lookup_surprisal(feature) for feature in features}
