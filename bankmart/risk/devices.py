"""Graph analysis of feed accounts connected by shared devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.functions.money import ratio
from bankmart.operators.diffusion import propagate_scores
from bankmart.operators.graph import connected_components, find_nearest_sources
from bankmart.operators.joins import join_dimensions
from bankmart.risk.monitoring import has_repeated_logins
from bankmart.runtime import checkpoint

SUSPECT_LOGIN_ATTEMPTS = 5

# Smooth each account's risk with a prior of one repeated-login transaction in ten, so that a short
# history cannot produce an extreme score.
PRIOR_RISKY_TRANSACTIONS = 1
PRIOR_TRANSACTIONS = 10


def _build_account_device_edges(feed: DataFrame) -> DataFrame:
    """Build one edge per account (``member``) and device (``link``, null if not recorded)."""
    return checkpoint(
        feed.filter(F.isnotnull("account_id"))
        .groupBy(F.col("account_id").alias("member"), F.col("device_id").alias("link"))
        .agg(
            F.count("*").alias("weight"),
            F.count_if(has_repeated_logins()).alias("risky"),
            F.max("login_attempts").alias("most_attempts"),
        )
    )


def find_device_rings(feed: DataFrame) -> DataFrame:
    """Assign each account to a ring, its connected component in the shared-device graph."""
    device_usage = _build_account_device_edges(feed)
    edges = device_usage.select("member", "link").dropna()
    # All accounts on a device are in the same ring, so count the device once under any one of them.
    devices = edges.groupBy("link").agg(
        F.min("member").alias("member"), F.lit(1).alias("devices")
    )
    accounts = (
        device_usage.unionByName(devices, allowMissingColumns=True)
        .groupBy("member")
        .agg(F.count("devices").alias("devices"), F.sum("weight").alias("transactions"))
    )
    account_components = checkpoint(
        accounts.join(connected_components(edges), "member", "left").withColumn(
            "component", F.coalesce("component", "member")
        )
    )
    ring_totals = account_components.groupBy("component").agg(
        F.min("member").alias("ring_id"),
        F.count("*").alias("ring_accounts"),
        F.sum("devices").alias("ring_devices"),
        F.sum("transactions").alias("ring_transactions"),
    )
    ring_members = account_components.select(
        F.col("member").alias("account_id"), "component"
    )
    return join_dimensions(ring_members, {"component": ring_totals}, "inner").drop(
        "component"
    )


def compute_hops_to_suspects(feed: DataFrame) -> DataFrame:
    """Count the shared-device hops from an account to the nearest one with suspicious logins."""
    device_usage = _build_account_device_edges(feed)
    is_suspect = F.col("most_attempts") >= SUSPECT_LOGIN_ATTEMPTS
    suspects = device_usage.filter(is_suspect).select("member").distinct()
    nearest_suspects = find_nearest_sources(
        device_usage.select("member", "link").dropna(), suspects
    )
    return nearest_suspects.toDF("account_id", "hops", "nearest_suspect")


def propagate_risk(feed: DataFrame) -> DataFrame:
    """Score each account by averaging its own login risk and its devices' usage-weighted risk."""
    device_usage = _build_account_device_edges(feed.filter(F.isnotnull("device_id")))
    smoothed_risky_count = F.sum("risky") + PRIOR_RISKY_TRANSACTIONS
    own_risk = ratio(smoothed_risky_count, F.sum("weight") + PRIOR_TRANSACTIONS)
    accounts = device_usage.groupBy("member").agg(
        F.sum("weight").alias("transaction_count"), own_risk.alias("own")
    )
    propagated_scores = propagate_scores(
        device_usage.select("member", "link", "weight"),
        accounts.select("member", "own"),
    )
    return accounts.join(propagated_scores, "member", "left").select(
        F.col("member").alias("account_id"),
        "transaction_count",
        F.col("own").alias("own_risk"),
        F.coalesce("score", "own").alias("risk"),
    )
