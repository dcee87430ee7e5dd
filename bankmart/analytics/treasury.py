"""Treasury analytics: month-end balances by product and cash requirements by branch.

Facts are pre-aggregated per account and month or day before joining to accounts, which limits
skew from high-volume accounts in joins and windows. Amounts are never summed across currencies.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankmart.functions.dates import month_start
from bankmart.functions.money import TRANSACTION_ORDER_COLUMNS, is_successful, sum_money
from bankmart.operators.joins import join_dimensions
from bankmart.runtime import checkpoint
from bankmart.schemas import MONEY_TOTAL

CASH_DEPOSIT = "SETOR_TUNAI"
CASH_WITHDRAWAL = "TARIK_TUNAI"


def compute_month_end_balances(
    facts: DataFrame, accounts: DataFrame, end_date: date
) -> DataFrame:
    """Return account count, overdrawn count and total balance per product, currency and month.

    Only accounts with a known balance count, and inactive months keep the last balance. To avoid
    a row per account and month, deltas are summed by product and only totals are forward-filled.
    """
    product_keys = ["product_name", "currency"]
    balance = F.col("balance")
    closing_balances = (
        facts.filter(is_successful() & (F.to_date("transaction_at") <= end_date))
        .dropna(subset="balance_after")
        .groupBy("account_id", month_start("transaction_at").alias("active_month"))
        .agg(
            F.max_by("balance_after", F.struct(*TRANSACTION_ORDER_COLUMNS)).alias(
                "balance"
            )
        )
    )
    metrics = {
        "accounts": F.lit(1),
        "overdrawn_accounts": (balance < 0).cast("int"),
        "total_balance": balance,
    }
    account_window = Window.partitionBy("account_id").orderBy("active_month")
    monthly_deltas = (
        closing_balances.withColumns(metrics)
        .withColumns(
            {
                name: F.col(name) - F.lag(name, 1, 0).over(account_window)
                for name in metrics
            }
        )
        .join(accounts.select("account_id", *product_keys), "account_id")
        .groupBy(*product_keys, "active_month")
        .agg(*[F.sum(name).alias(name) for name in metrics])
    )
    product_window = Window.partitionBy(product_keys).orderBy("active_month")
    fill_until = F.add_months(F.lead("active_month").over(product_window), -1)
    months = F.sequence("active_month", "quiet_until", F.expr("INTERVAL 1 MONTH"))
    return (
        monthly_deltas.withColumns(
            {name: F.sum(name).over(product_window) for name in metrics}
        )
        .withColumn("total_balance", F.col("total_balance").cast(MONEY_TOTAL))
        .withColumn("quiet_until", F.coalesce(fill_until, F.lit(end_date)))
        .select(*product_keys, F.explode(months).alias("month_start"), *metrics)
    )


def compute_cash_requirements(facts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return cash inflow, outflow and required opening cash per branch, currency and month.

    ``cash_needed`` is the peak end-of-day excess of cumulative withdrawals over deposits.
    """
    flow_types = {"cash_in": CASH_DEPOSIT, "cash_out": CASH_WITHDRAWAL}
    txn_type = F.col("transaction_type")
    amount = F.col("amount")
    daily_account_totals = checkpoint(
        facts.filter(is_successful() & txn_type.isin(*flow_types.values()))
        .dropna(subset=["branch_id", "transaction_at", "amount"])
        .groupBy("account_id", "branch_id", F.to_date("transaction_at").alias("day"))
        .agg(
            *[
                F.sum(F.when(txn_type == code, amount).otherwise(0)).alias(name)
                for name, code in flow_types.items()
            ]
        )
    )
    group_keys = ["branch_id", "currency", "month_start"]
    running_window = Window.partitionBy(group_keys).orderBy("day")
    totals = [sum_money(name).alias(name) for name in flow_types]
    cash_needed = (
        F.greatest(F.max("shortfall"), F.lit(0)).cast(MONEY_TOTAL).alias("cash_needed")
    )
    return (
        join_dimensions(
            daily_account_totals,
            {"account_id": accounts.select("account_id", "currency")},
            "inner",
        )
        .withColumn("month_start", month_start("day"))
        .groupBy(*group_keys, "day")
        .agg(*totals)
        .withColumn(
            "shortfall",
            F.sum(F.col("cash_out") - F.col("cash_in")).over(running_window),
        )
        .groupBy(group_keys)
        .agg(*totals, cash_needed)
    )
