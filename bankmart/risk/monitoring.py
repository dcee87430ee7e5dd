"""Transaction monitoring rules. Every rule applies to all accounts, including high-volume ones."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bankmart.functions.dates import epoch_micros, interval_seconds
from bankmart.functions.money import (
    TRANSACTION_ORDER_COLUMNS,
    is_outflow,
    is_successful,
    ratio,
)
from bankmart.operators.joins import join_dimensions
from bankmart.operators.ordering import (
    add_running_aggregates,
    add_lookback_measures,
    add_rolling_totals,
)
from bankmart.runtime import checkpoint
from bankmart.schemas import MONEY_TOTAL

REPEATED_LOGIN_ATTEMPTS = 3


def has_repeated_logins() -> Column:
    """Return whether a feed transaction reached the login attempt threshold. Never null."""
    return (F.col("login_attempts") >= REPEATED_LOGIN_ATTEMPTS).eqNullSafe(True)


def find_rule_violations(
    facts: DataFrame, accounts: DataFrame, fact_keys: DataFrame | None = None
) -> DataFrame:
    """Find successful transactions posted outside the account's lifetime or to a non-owner."""
    successful = facts.filter(is_successful()).select(
        "transaction_id", "account_id", "customer_id", "transaction_date", "amount"
    )
    owner_id = F.col("customer_id").alias("owner_id")
    account_lookup = accounts.select("account_id", owner_id, "open_date", "close_date")

    def check_rule(name: str, is_violated: Column, days_outside: Column) -> Column:
        violation = F.struct(
            F.lit(name).alias("violation"), days_outside.alias("days_outside")
        )
        return F.when(is_violated, violation)

    days_before_open = F.datediff("open_date", "transaction_date")
    days_after_close = F.datediff("transaction_date", "close_date")
    violations = F.array(
        check_rule("BEFORE_OPENING", days_before_open > 0, days_before_open),
        check_rule("AFTER_CLOSING", days_after_close > 0, days_after_close),
        check_rule(
            "WRONG_OWNER", F.col("customer_id") != F.col("owner_id"), F.lit(None)
        ),
    )
    return (
        join_dimensions(
            successful, {"account_id": account_lookup}, "inner", keys_like=fact_keys
        )
        .select("*", F.inline(violations))
        .filter(F.isnotnull("violation"))
        .select("transaction_id", "violation", "account_id", "amount", "days_outside")
    )


def detect_outflow_bursts(
    facts: DataFrame, window_seconds: int = 600, min_count: int = 5
) -> DataFrame:
    """Flag outflows of any status where the account's rolling outflow count reaches ``min_count``.

    Outflows with the same timestamp share a window, so they are pre-aggregated by account and
    timestamp. A batch posted under one timestamp then reduces to one row, regardless of its size.
    """
    group_keys = ["account_id", "transaction_at"]
    eligible = facts.filter(is_outflow()).dropna(subset=group_keys)
    outflows = checkpoint(eligible.select("transaction_id", *group_keys, "amount"))
    measures = {
        "window_count": F.count("*"),
        "amounts": F.count("amount"),
        "value": F.sum("amount"),
    }
    timestamp_totals = outflows.groupBy(group_keys).agg(
        *[m.alias(name) for name, m in measures.items()]
    )
    event_micros = epoch_micros("transaction_at")
    window_micros = window_seconds * 10**6
    rolling_totals = add_rolling_totals(
        timestamp_totals,
        ["account_id"],
        event_micros,
        window_micros,
        {n: F.col(n) for n in measures},
    )

    join_key = F.struct(group_keys).alias("instant")
    window_value = F.when(F.col("amounts") > 0, F.col("value").cast(MONEY_TOTAL)).alias(
        "window_value"
    )
    bursts = rolling_totals.filter(F.col("window_count") >= min_count).select(
        join_key, "window_count", window_value
    )
    flagged = join_dimensions(
        outflows.select("*", join_key), {"instant": bursts}, "inner"
    )
    return flagged.select("transaction_id", *group_keys, "window_count", "window_value")


def detect_unusual_amounts(
    facts: DataFrame,
    lookback_rows: int = 20,
    min_history: int = 5,
    multiplier: int = 10,
) -> DataFrame:
    """Flag successful transactions above ``multiplier`` times the account's trailing mean."""
    amount = F.col("amount")
    count = F.col("history_count")
    total = F.col("history_total")
    eligible = facts.filter(is_successful() & (amount > 0))
    transactions = eligible.select(
        "account_id", *TRANSACTION_ORDER_COLUMNS, amount
    ).dropna()

    def build_history_measures(window: WindowSpec) -> dict[str, Column]:
        # Cumulative sums process each row once; a sliding frame would do so `lookback_rows` times.
        def cumulative_sum(offset: int) -> Column:
            frame = window.rowsBetween(Window.unboundedPreceding, offset)
            return F.zeroifnull(F.sum(amount).over(frame))

        return {
            "history_count": F.least(
                F.row_number().over(window) - 1, F.lit(lookback_rows)
            ),
            "history_total": cumulative_sum(-1) - cumulative_sum(-lookback_rows - 1),
        }

    mean = ratio(total, count)
    return (
        add_lookback_measures(
            transactions,
            ["account_id"],
            TRANSACTION_ORDER_COLUMNS,
            lookback_rows,
            build_history_measures,
        )
        .filter((count >= min_history) & (amount * count > total * multiplier))
        .select(
            "transaction_id",
            "account_id",
            amount,
            count,
            mean.alias("history_mean"),
            ratio(amount, mean).alias("times_mean"),
        )
    )


def detect_double_postings(facts: DataFrame, gap_seconds: int = 120) -> DataFrame:
    """Flag successful postings repeated within ``gap_seconds``, with each chain's original."""
    match_keys = ["account_id", "channel_id", "transaction_type", "amount"]
    payments = (
        facts.filter(is_successful())
        .select(*match_keys, *TRANSACTION_ORDER_COLUMNS)
        .dropna()
    )

    def build_repeat_columns(window: WindowSpec) -> dict[str, Column]:
        previous_at, second_previous_at = (
            F.lag("transaction_at", offset).over(window) for offset in (1, 2)
        )
        return {
            "is_repeat": F.col("transaction_at")
            <= previous_at + interval_seconds(gap_seconds),
            "follows_repeat": previous_at
            <= second_previous_at + interval_seconds(gap_seconds),
            "previous": F.lag(F.struct("transaction_id", "position")).over(window),
        }

    # A chain's first repeat references the original, so the forward fill only needs the repeats.
    origin = F.when(~F.col("follows_repeat").eqNullSafe(True), F.col("previous")).alias(
        "origin"
    )
    repeats = checkpoint(
        add_lookback_measures(
            payments, match_keys, TRANSACTION_ORDER_COLUMNS, 2, build_repeat_columns
        )
        .filter("is_repeat")
        .select("transaction_id", "account_id", "amount", "position", origin)
    )
    fill_columns = {"passed_on": F.col("origin")}
    forward_filled = add_running_aggregates(
        repeats, ["account_id"], ["position"], latest=fill_columns
    )
    original = F.coalesce("origin", "passed_on")
    return forward_filled.select(
        "transaction_id",
        original["transaction_id"].alias("original_transaction_id"),
        "account_id",
        "amount",
        (F.col("position") - original["position"]).alias("repeat_no"),
    )


def detect_takeover_signals(feed: DataFrame, jump_seconds: int = 3_600) -> DataFrame:
    """Flag feed transactions with a device new to the account, a location jump or login retries."""
    order_by = ["transaction_date", "transaction_id"]
    events = checkpoint(
        feed.dropna(subset=["account_id", "transaction_date"]).select(
            "account_id",
            *order_by,
            "device_id",
            "location",
            has_repeated_logins().alias("many_logins"),
        )
    )
    first_device_uses = (
        events.filter(F.isnotnull("device_id"))
        .groupBy("account_id", "device_id")
        .agg(F.min(F.struct(order_by)).alias("first"))
        .select("first.transaction_id", F.lit(True).alias("is_first_use"))
    )

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_at": F.lag("transaction_date").over(window),
            "previous_location": F.lag("location").over(window),
        }

    is_within_window = F.col("transaction_date") <= F.col(
        "previous_at"
    ) + interval_seconds(jump_seconds)
    location_changed = F.col("location") != F.col("previous_location")
    signals = {
        "new_device": F.isnotnull("is_first_use") & F.isnotnull("previous_at"),
        "location_jump": (is_within_window & location_changed).eqNullSafe(True),
        "many_logins": F.col("many_logins"),
    }
    return (
        add_lookback_measures(
            events.drop("device_id"), ["account_id"], order_by, 1, build_lag_columns
        )
        .join(first_device_uses, "transaction_id", "left")
        .withColumns(
            {
                **signals,
                "signal_count": sum(signal.cast("int") for signal in signals.values()),
            }
        )
        .filter("signal_count > 0")
        .select(
            "transaction_id", "account_id", "transaction_date", *signals, "signal_count"
        )
    )
