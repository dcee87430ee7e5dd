"""Named risk queries that run against a warehouse or a folder of extracts."""

from pyspark.sql import DataFrame, SparkSession

from bankmart.risk import devices, fraud, identity, monitoring, tracing
from bankmart.warehouse import Warehouse


def fraud_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Compare confirmed fraud with all transactions by month, region and channel."""
    warehouse = Warehouse(spark, folder)
    return fraud.compute_exposure(
        warehouse.amounts, warehouse.alerts, warehouse.branches, warehouse.channels
    )


def alert_threshold_review(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision and recall at each alert score threshold, for tuning the fraud levels."""
    return fraud.evaluate_thresholds(Warehouse(spark, folder).alerts)


def fraud_lookback_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize account activity in the week before each confirmed fraud and until flagged."""
    warehouse = Warehouse(spark, folder)
    return fraud.summarize_lookback_activity(warehouse.amounts, warehouse.alerts)


def stratified_audit_sample(
    spark: SparkSession, folder: str, seed: int = 2026
) -> DataFrame:
    """Return all confirmed fraud and a seeded 2% sample of each branch's other transactions."""
    warehouse = Warehouse(spark, folder)
    return fraud.draw_audit_sample(warehouse.amounts, warehouse.alerts, seed)


def account_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find successful transactions posted outside the account's lifetime or to a non-owner."""
    warehouse = Warehouse(spark, folder)
    return monitoring.find_rule_violations(
        warehouse.movements, warehouse.accounts, warehouse.fact_keys
    )


def velocity_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Five or more outflows from one account within ten minutes."""
    return monitoring.detect_outflow_bursts(Warehouse(spark, folder).amounts)


def unusual_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag amounts above ten times the mean of the account's previous twenty transactions."""
    return monitoring.detect_unusual_amounts(Warehouse(spark, folder).movements)


def double_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Flag duplicate payments posted under a new ID within two minutes."""
    return monitoring.detect_double_postings(Warehouse(spark, folder).movements)


def trace_outflow_funds(spark: SparkSession, folder: str) -> DataFrame:
    """Match each outflow to the inflows that funded it, in FIFO order."""
    return tracing.allocate_funds_to_outflows(Warehouse(spark, folder).movements)


def feed_takeover_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Flag feed transactions with account takeover signals."""
    return monitoring.detect_takeover_signals(Warehouse(spark, folder).feed)


def shared_device_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Group feed accounts into rings connected by shared devices."""
    return devices.find_device_rings(Warehouse(spark, folder).feed)


def suspect_account_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Count shared-device hops from each feed account to an account with suspicious logins."""
    return devices.compute_hops_to_suspects(Warehouse(spark, folder).feed)


def device_risk_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """Score each feed account by propagating login risk through shared devices."""
    return devices.propagate_risk(Warehouse(spark, folder).feed)


def similar_customer_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer pairs with the same birth date and names within an edit distance of two."""
    return identity.find_similar_customers(Warehouse(spark, folder).customers)


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customer records by shared email addresses and phone numbers."""
    return identity.cluster_identities(Warehouse(spark, folder).customers)
