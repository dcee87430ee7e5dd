"""FIFO allocation of an account's funds to its outflows.

Funds and outflows are mapped to intervals on separate cumulative sums. An outflow is paid by the
funds whose intervals overlap its own. Both steps use running aggregates over sorted ranges, which
avoids a cross join of outflows and inflows and distributes a high-volume account over many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.functions.money import (
    TRANSACTION_ORDER_COLUMNS,
    is_outflow,
    is_successful,
    sum_money,
)
from bankmart.operators.ordering import add_running_aggregates
from bankmart.runtime import store
from bankmart.schemas import MONEY, MONEY_TOTAL

_OUTFLOW = "OUTFLOW"


def allocate_funds_to_outflows(facts: DataFrame) -> DataFrame:
    """Return one row per successful outflow and funding source allocated to it.

    A source is the account's ``OPENING`` balance or an ``INFLOW``, which may postdate the outflow.
    Any unfunded remainder is ``UNCOVERED``. ``held_days`` counts the days from inflow to outflow.
    """
    kind = F.when(is_outflow(), _OUTFLOW).otherwise("INFLOW").alias("kind")
    eligible = (
        facts.filter(is_successful() & (F.col("amount") > 0))
        .dropna(subset=["account_id", "transaction_at"])
        .select(
            "account_id", *TRANSACTION_ORDER_COLUMNS, "amount", "balance_before", kind
        )
    )
    with store(eligible) as movements:
        intervals = _compute_cumulative_intervals(movements.rows)

    # Each overlapping pair is matched once, on the row of the interval that starts later.
    current = F.col("stretch")
    is_outflow_row = F.col("stretch.kind") == _OUTFLOW
    fill_columns = {
        "outflow": F.when(is_outflow_row, current),
        "fund": F.when(~is_outflow_row, current),
    }
    forward_filled = add_running_aggregates(
        intervals,
        ["account_id"],
        ["stretch.start", is_outflow_row],
        latest=fill_columns,
    )
    outflow, fund = (F.coalesce(value, name) for name, value in fill_columns.items())
    overlap = F.least(outflow.end, fund.end) - current.start
    return forward_filled.filter(
        (outflow.end > current.start) & (fund.end > current.start)
    ).select(
        outflow.transaction_id.alias("outflow_id"),
        fund.kind.alias("fund_kind"),
        fund.transaction_id.alias("inflow_id"),
        "account_id",
        overlap.cast(MONEY).alias("matched_amount"),
        F.datediff(outflow.day, fund.day).alias("held_days"),
    )


def _compute_cumulative_intervals(movements: DataFrame) -> DataFrame:
    """Compute the cumulative amount interval (``stretch``) of each fund and outflow.

    A final ``UNCOVERED`` fund, equal to the account's total outflows, absorbs any shortfall.
    """
    synthetic_funds = (
        movements.groupBy("account_id")
        .agg(
            F.min_by("balance_before", F.struct(*TRANSACTION_ORDER_COLUMNS))
            .cast(MONEY_TOTAL)
            .alias("opening"),
            sum_money(F.when(F.col("kind") == _OUTFLOW, F.col("amount"))).alias(
                "spent"
            ),
        )
        .selectExpr(
            "account_id",
            "stack(2, -1, 'OPENING', opening, 1, 'UNCOVERED', spent) AS (phase, kind, amount)",
        )
        .filter("amount > 0")
    )
    transactions = movements.drop("balance_before").withColumn("phase", F.lit(0))
    entries = transactions.unionByName(
        synthetic_funds, allowMissingColumns=True
    ).withColumn("is_spent", F.col("kind") == _OUTFLOW)
    order_by = ["phase", *TRANSACTION_ORDER_COLUMNS]
    running_totals = add_running_aggregates(
        entries, ["account_id", "is_spent"], order_by, {"start": F.col("amount")}
    )
    end = F.expr("start + amount AS end")
    day = F.to_date("transaction_at").alias("day")
    interval = F.struct("start", end, "kind", "transaction_id", day)
    return running_totals.select("account_id", interval.alias("stretch"))
