"""Named analytics queries over a warehouse or a directory of extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bankmart import schemas
from bankmart.analytics import (
    accounts,
    branches,
    channels,
    customers,
    lifetimes,
    retries,
    sketches,
    summaries,
    treasury,
)
from bankmart.clock import AS_OF, FIRST_DAY, LAST_DAY
from bankmart.plans.derived import build_date_dimension
from bankmart.runtime import create_scratch_path
from bankmart.sources.tables import Table
from bankmart.warehouse import Warehouse


def account_running_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's successful transactions with sequence numbers and running net flow."""
    return accounts.compute_running_ledger(Warehouse(spark, folder).movements)


def account_monthly_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly statements per account, including months with no activity."""
    return accounts.build_monthly_statements(Warehouse(spark, folder).movements)


def account_average_daily_balance(
    spark: SparkSession, folder: str, year: int = LAST_DAY.year
) -> DataFrame:
    """Return the average end-of-day balance and simple interest per account for ``year``."""
    warehouse = Warehouse(spark, folder)
    return accounts.compute_average_daily_balance(
        warehouse.movements, warehouse.accounts, year
    )


def balance_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return transactions whose balances do not reconcile with their amount or the prior balance."""
    return accounts.find_balance_discrepancies(Warehouse(spark, folder).movements)


def currency_net_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly settled inflows, outflows and net flow per currency and account type."""
    warehouse = Warehouse(spark, folder)
    return accounts.compute_net_flows(warehouse.movements, warehouse.accounts)


def product_month_end_balances(
    spark: SparkSession, folder: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Return month-end balances per product and currency."""
    warehouse = Warehouse(spark, folder)
    return treasury.compute_month_end_balances(
        warehouse.movements, warehouse.accounts, last_day
    )


def branch_cash_needs(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly cash inflows, outflows and required cash on hand per branch and currency."""
    warehouse = Warehouse(spark, folder)
    return treasury.compute_cash_requirements(warehouse.movements, warehouse.accounts)


def dormant_accounts(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return accounts with an active status that have been idle for at least 180 days."""
    warehouse = Warehouse(spark, folder)
    return accounts.find_dormant_accounts(
        warehouse.movements, warehouse.accounts, as_of
    )


def open_accounts_by_month(
    spark: SparkSession,
    folder: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Count monthly openings, closures and month-end open accounts by branch and account type."""
    return accounts.count_open_accounts_by_month(
        Warehouse(spark, folder).accounts, first_day, last_day
    )


def overdraft_episodes(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each overdraft episode with its minimum balance, duration and end time."""
    return lifetimes.find_overdraft_episodes(Warehouse(spark, folder).movements, as_of)


def account_survival_curves(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the Kaplan-Meier account survival curve for each product."""
    return lifetimes.estimate_survival_curves(Warehouse(spark, folder).accounts, as_of)


def failed_transaction_retries(
    spark: SparkSession, folder: str, within_seconds: int = 600
) -> DataFrame:
    """Return each failed transaction and its successful retry within the time limit, if any."""
    return retries.match_successful_retries(
        Warehouse(spark, folder).movements, within_seconds
    )


def customer_360(spark: SparkSession, folder: str, store_in: str = "") -> DataFrame:
    """Write one profile row per customer and return the stored table."""
    warehouse = Warehouse(spark, folder)
    profiles = customers.build_customer_profiles(
        warehouse.customers,
        warehouse.accounts,
        warehouse.amounts,
        warehouse.channels,
        warehouse.alerts,
    )
    return Table(spark, store_in or create_scratch_path(spark, "customer_360")).replace(
        profiles
    )


def customer_rfm_scores(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return recency, frequency and monetary value (RFM) scores per customer."""
    warehouse = Warehouse(spark, folder)
    return customers.compute_rfm_scores(warehouse.movements, warehouse.customers, as_of)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly retention for each registration cohort."""
    warehouse = Warehouse(spark, folder)
    return customers.compute_cohort_retention(warehouse.movements, warehouse.customers)


def product_cross_holding(spark: SparkSession, folder: str) -> DataFrame:
    """Return confidence and lift for pairs of products held by the same customer."""
    return customers.compute_cross_holding(Warehouse(spark, folder).accounts)


def churn_rate_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """Return churn rates by age, balance, credit score band and other attributes."""
    return customers.compute_churn_by_attribute(Warehouse(spark, folder).churn)


def branch_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten customers by transaction value per branch and year."""
    warehouse = Warehouse(spark, folder)
    return branches.rank_top_customers(
        warehouse.amounts, warehouse.customers, warehouse.branches
    )


def branch_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return each branch's monthly transaction value and year-over-year growth."""
    warehouse = Warehouse(spark, folder)
    return branches.compute_year_over_year(warehouse.amounts, warehouse.branches)


def channel_daily_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return each channel's daily failure rate and its trailing four-week baseline."""
    warehouse = Warehouse(spark, folder)
    return channels.compute_daily_health(warehouse.movements, warehouse.channels)


def channel_load_by_day_type(
    spark: SparkSession,
    folder: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return mean and peak hourly load per channel for workdays, weekends and holidays."""
    warehouse = Warehouse(spark, folder)
    date_dimension = build_date_dimension(first_day, last_day, warehouse.holidays)
    return channels.compute_load_by_day_type(
        warehouse.amounts, warehouse.channels, date_dimension
    )


def channel_switch_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the year-to-year transition matrix of customers' primary channels."""
    warehouse = Warehouse(spark, folder)
    return channels.build_switch_matrix(warehouse.amounts, warehouse.channels)


def transaction_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return totals for every combination of year, region, segment and channel category."""
    warehouse = Warehouse(spark, folder)
    return summaries.build_transaction_cube(
        warehouse.amounts, warehouse.branches, warehouse.customers, warehouse.channels
    )


def segment_amount_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact amount percentiles per customer segment and transaction type."""
    warehouse = Warehouse(spark, folder)
    return summaries.compute_segment_percentiles(
        warehouse.amounts, warehouse.customers, warehouse.fact_keys
    )


def approx_active_customers(
    spark: SparkSession, folder: str, store_in: str = ""
) -> DataFrame:
    """Write HLL sketches by region and month, then estimate active customers for each period."""
    warehouse = Warehouse(spark, folder)
    table = Table(spark, store_in or create_scratch_path(spark, "customer_sketches"))
    stored_sketches = table.replace(
        sketches.build_customer_sketches(warehouse.amounts, warehouse.branches)
    )
    return sketches.estimate_active_customers(stored_sketches)


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate p50, p95 and p99 amounts per channel and month."""
    return sketches.estimate_amount_quantiles(Warehouse(spark, folder).amounts)


def approx_feed_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent accounts, devices, IP addresses and merchants in the raw feed."""
    return sketches.find_heavy_hitters(Warehouse(spark, folder).staged(schemas.FEED))
