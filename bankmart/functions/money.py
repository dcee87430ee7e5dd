"""Transaction direction, status and amount expressions. Sums are exact; ratios are doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bankmart.schemas import MONEY_TOTAL

# Transaction types that reduce the balance: debit, transfer, cash withdrawal, payment.
OUTFLOW_TYPES = ("DEBIT", "TRANSFER_OUT", "TARIK_TUNAI", "PEMBAYARAN")

# Sort key for transactions within an account.
TRANSACTION_ORDER_COLUMNS = ("transaction_at", "transaction_id")


def is_successful() -> Column:
    """Return true if the transaction succeeded and so affected the account balance."""
    return F.col("status") == "SUCCESS"


def is_failed() -> Column:
    """Return true if the transaction failed."""
    return F.col("status") == "FAILED"


def is_active_account() -> Column:
    """Return true if the account is active (neither dormant nor closed)."""
    return F.col("status") == "ACTIVE"


def is_outflow() -> Column:
    """Return true for outflow transaction types. All other types, including null, are inflows."""
    return F.col("transaction_type").isin(*OUTFLOW_TYPES).eqNullSafe(True)


def signed_amount() -> Column:
    """Return the transaction amount, negated for outflows."""
    return F.when(is_outflow(), -F.col("amount")).otherwise(F.col("amount"))


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of amounts or subtotals, or null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles to avoid decimal rounding; null if ``denominator`` is null or zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def growth_percentage(current: Column, previous: Column) -> Column:
    """Return the percentage change, or null if ``previous`` is null or zero."""
    return ratio((current - previous) * 100, previous)
