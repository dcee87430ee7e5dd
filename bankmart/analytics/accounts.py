"""Account ledgers, statements, balances and lifecycle metrics.

Transactions are ordered within an account by ``transaction_at``, then ``transaction_id``.
Transaction-level results use the sliced window operators, which spread a skewed account across
tasks. The rest pre-aggregate by day or month, so the date range bounds their window partitions.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bankmart.functions.dates import month_start
from bankmart.functions.money import (
    TRANSACTION_ORDER_COLUMNS,
    is_active_account,
    is_outflow,
    is_successful,
    sum_money,
    ratio,
    signed_amount,
)
from bankmart.functions.parsing import cast_lenient
from bankmart.operators.joins import join_dimensions
from bankmart.operators.ordering import add_running_aggregates, add_lookback_measures
from bankmart.runtime import checkpoint
from bankmart.schemas import MONEY_TOTAL

DAYS_PER_INTEREST_YEAR = 365


def _filter_successful_facts(facts: DataFrame, *required_columns: str) -> DataFrame:
    """Return successful facts with a non-null account, timestamp and ``required_columns``."""
    return facts.filter(is_successful()).dropna(
        subset=["account_id", "transaction_at", *required_columns]
    )


def compute_running_ledger(facts: DataFrame) -> DataFrame:
    """Return each successful transaction's sequence number and running net flow per account."""
    net_amount = F.col("signed_amount")
    entries = _filter_successful_facts(facts, "amount").select(
        "account_id", *TRANSACTION_ORDER_COLUMNS, signed_amount().alias("signed_amount")
    )
    prior_totals = {"entries_before": F.lit(1), "net_before": net_amount}
    return add_running_aggregates(
        entries, ["account_id"], TRANSACTION_ORDER_COLUMNS, totals=prior_totals
    ).select(
        "transaction_id",
        "account_id",
        "transaction_at",
        (F.col("entries_before") + 1).alias("entry_no"),
        net_amount,
        (F.col("net_before").cast(MONEY_TOTAL) + net_amount)
        .cast(MONEY_TOTAL)
        .alias("running_net"),
    )


def build_monthly_statements(facts: DataFrame) -> DataFrame:
    """Build a statement for every month from an account's first transaction to its last.

    Stored balances are used as is. Months with no activity forward-fill the previous closing
    balance as both their opening and closing balance.
    """
    amount = F.col("amount")
    sort_key = F.struct(*TRANSACTION_ORDER_COLUMNS)
    active_months = (
        _filter_successful_facts(facts, "amount", "balance_before", "balance_after")
        .groupBy("account_id", month_start("transaction_at").alias("active_month"))
        .agg(
            F.count("*").alias("entry_count"),
            F.min_by("balance_before", sort_key).alias("opening_balance"),
            sum_money(F.when(~is_outflow(), amount).otherwise(0)).alias("money_in"),
            sum_money(F.when(is_outflow(), amount).otherwise(0)).alias("money_out"),
            F.max_by("balance_after", sort_key).alias("closing_balance"),
        )
    )
    account_window = Window.partitionBy("account_id").orderBy("active_month")
    next_active_month = F.lead("active_month").over(account_window)
    fill_end_month = F.coalesce(F.add_months(next_active_month, -1), "active_month")
    months = F.sequence("active_month", "quiet_until", F.expr("INTERVAL 1 MONTH"))

    def fill_if_inactive(name: str, fill_value: Column | int) -> Column:
        is_inactive = F.col("month_start") > F.col("active_month")
        return F.when(is_inactive, fill_value).otherwise(F.col(name)).alias(name)

    return (
        active_months.withColumn("quiet_until", fill_end_month)
        .withColumn("month_start", F.explode(months))
        .select(
            "account_id",
            "month_start",
            fill_if_inactive("entry_count", 0),
            fill_if_inactive("opening_balance", F.col("closing_balance")),
            fill_if_inactive("money_in", 0),
            fill_if_inactive("money_out", 0),
            "closing_balance",
        )
    )


def compute_average_daily_balance(
    facts: DataFrame, accounts: DataFrame, year: int
) -> DataFrame:
    """Compute each account's mean and minimum end-of-day balance and simple interest for ``year``.

    Each balance is weighted by its duration in days, which avoids exploding to one row per day.
    Interest is null when the account's rate cannot be parsed as a number.
    """
    year_start = F.lit(date(year, 1, 1))
    next_year_start = F.lit(date(year + 1, 1, 1))
    # Clamp earlier dates to January 1, since prior years only supply the opening balance.
    day = F.greatest(F.to_date("transaction_at"), year_start).alias("day")
    daily_balances = (
        _filter_successful_facts(facts, "balance_after")
        .filter(F.to_date("transaction_at") < next_year_start)
        .groupBy("account_id", day)
        .agg(
            F.max_by("balance_after", F.struct(*TRANSACTION_ORDER_COLUMNS)).alias(
                "balance"
            )
        )
    )
    next_balance_date = F.lead("day").over(
        Window.partitionBy("account_id").orderBy("day")
    )
    yearly_balances = (
        daily_balances.withColumn(
            "days", F.datediff(F.coalesce(next_balance_date, next_year_start), "day")
        )
        .groupBy("account_id")
        .agg(
            F.sum("days").cast("int").alias("balance_days"),
            F.sum(F.col("balance") * F.col("days")).alias("balance_sum"),
            F.min("balance").alias("lowest_balance"),
        )
    )
    daily_rate = cast_lenient("interest_rate", "double") / (
        100 * DAYS_PER_INTEREST_YEAR
    )
    return yearly_balances.join(accounts, "account_id").select(
        "account_id",
        "balance_days",
        ratio(F.col("balance_sum"), F.col("balance_days")).alias("average_balance"),
        "lowest_balance",
        (F.col("balance_sum") * daily_rate).alias("interest"),
    )


def find_balance_discrepancies(facts: DataFrame) -> DataFrame:
    """Return successful transactions whose stored balances do not reconcile to the cent.

    ``posting_gap`` is the balance change minus the signed amount. ``carry_gap`` is
    ``balance_before`` minus the ``balance_after`` of the account's previous transaction.
    """
    before = F.col("balance_before")
    after = F.col("balance_after")
    gap_type = "decimal(20,2)"
    posting_gap = (after - before - signed_amount()).cast(gap_type).alias("posting_gap")
    entries = _filter_successful_facts(
        facts, "amount", "balance_before", "balance_after"
    ).select("account_id", *TRANSACTION_ORDER_COLUMNS, before, after, posting_gap)

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_transaction_id": F.lag("transaction_id").over(window),
            "carry_gap": (before - F.lag(after).over(window)).cast(gap_type),
        }

    entries_with_gaps = add_lookback_measures(
        entries, ["account_id"], TRANSACTION_ORDER_COLUMNS, 1, build_lag_columns
    )
    return entries_with_gaps.filter("posting_gap != 0 OR carry_gap != 0").select(
        "transaction_id",
        "account_id",
        "previous_transaction_id",
        "posting_gap",
        "carry_gap",
    )


def compute_net_flows(facts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute inflows, outflows and net flow by booking month, currency and account type.

    Unlike the standard reports, which sum the gross amount of every transaction, this includes
    only successful transactions, nets outflows against inflows and groups by currency.
    """
    amount = F.col("amount")
    account_flows = (
        facts.filter(is_successful())
        .dropna(subset=["transaction_date", "amount"])
        .groupBy("account_id", month_start("transaction_date").alias("month_start"))
        .agg(
            F.sum(F.when(~is_outflow(), amount).otherwise(0)).alias("money_in"),
            F.sum(F.when(is_outflow(), amount).otherwise(0)).alias("money_out"),
        )
    )
    return (
        account_flows.join(accounts, "account_id")
        .groupBy("month_start", "currency", "account_type")
        .agg(
            sum_money("money_in").alias("money_in"),
            sum_money("money_out").alias("money_out"),
        )
        .withColumn(
            "net_flow", (F.col("money_in") - F.col("money_out")).cast(MONEY_TOTAL)
        )
    )


def find_dormant_accounts(
    facts: DataFrame, accounts: DataFrame, as_of: date, min_idle_days: int = 180
) -> DataFrame:
    """Return accounts with an active status that have been idle for at least ``min_idle_days``.

    Flags owners active on another account. With no transactions, idle time starts at ``open_date``.
    """
    last_activity = (
        facts.filter(is_successful() & (F.col("transaction_date") <= as_of))
        .groupBy("account_id")
        .agg(F.max("transaction_date").alias("last_activity_date"))
    )
    account_details = accounts.select(
        "account_id", "customer_id", "status", "open_date"
    )
    activity = checkpoint(account_details.join(last_activity, "account_id", "left"))

    recently_active = activity.filter(
        F.datediff(F.lit(as_of), "last_activity_date") < min_idle_days
    )
    active_owners = recently_active.select(
        "customer_id", F.lit(True).alias("is_active")
    ).distinct()
    idle_days = F.datediff(F.lit(as_of), F.coalesce("last_activity_date", "open_date"))
    is_dormant = is_active_account() & (
        idle_days.isNull() | (idle_days >= min_idle_days)
    )
    dormant_accounts = activity.filter(is_dormant).select(
        "account_id", "customer_id", "last_activity_date", idle_days.alias("idle_days")
    )
    return join_dimensions(dormant_accounts, {"customer_id": active_owners}).select(
        *dormant_accounts.columns,
        F.isnotnull("is_active").alias("owner_active_elsewhere")
    )


def count_open_accounts_by_month(
    accounts: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count monthly openings, closures and month-end open accounts by branch and account type.

    Accounts with a null ``open_date``, or a ``close_date`` before it, are excluded.
    """
    group_keys = ["branch_id", "account_type"]
    first_month = month_start(F.lit(first_day))
    last_month = month_start(F.lit(last_day))

    def build_event(month: Column, opened: int, closed: int) -> Column:
        return F.struct(
            month.alias("month_start"),
            F.lit(opened).alias("opened"),
            F.lit(closed).alias("closed"),
        )

    valid_accounts = accounts.filter(
        F.coalesce("close_date", "open_date") >= F.col("open_date")
    )
    lifecycle_events = [
        build_event(month_start("open_date"), 1, 0),
        build_event(month_start("close_date"), 0, 1),
    ]
    months = F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH"))
    month_spine = F.transform(months, lambda month: build_event(month, 0, 0))
    events = valid_accounts.select(
        *group_keys, F.inline(F.array(lifecycle_events))
    ).union(
        valid_accounts.select(group_keys)
        .distinct()
        .select(*group_keys, F.inline(month_spine))
    )
    cumulative_window = Window.partitionBy(group_keys).orderBy("month_start")
    return (
        events.filter(F.col("month_start") <= last_month)
        .groupBy(*group_keys, "month_start")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
        .withColumn(
            "open_at_end",
            F.sum(F.col("opened") - F.col("closed")).over(cumulative_window),
        )
        .filter(F.col("month_start") >= first_month)
    )
