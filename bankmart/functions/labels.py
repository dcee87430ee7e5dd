"""Band and category labels. The first matching rule applies; nulls get the default label."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel used when no rule matches. It is a string, not a null, and existing reports group by it.
UNCLASSIFIED = "NULL"

# Exclusive upper bound of each band.
CREDIT_BANDS = {"Poor": 580, "Fair": 670, "Good": 740, "Very Good": 800}
SALARY_BANDS = {
    "Low": 5_000_000,
    "Lower Middle": 15_000_000,
    "Middle": 30_000_000,
    "Upper Middle": 50_000_000,
}
AGE_GROUPS = {"Young": 30, "Middle": 46, "Senior": 61}
BALANCE_BANDS = {"Low": 50_000, "Medium": 100_000, "High": 150_000}

# Minimum score for each fraud level.
FRAUD_LEVELS = {"HIGH": Decimal("0.90"), "MEDIUM": Decimal("0.75")}

# Product name keywords: savings, term deposit, current account.
ACCOUNT_TYPES = {"Tabungan": "TABUNGAN", "Deposito": "DEPOSITO", "Giro": "GIRO"}
# Branch code substrings: main office, cash office, sub-branch.
BRANCH_TYPES = ("KCU", "KK", "KCP")

# Channel codes by exact channel name, and the codes in each category.
CHANNEL_CODES = {
    "ATM": "ATM",
    "Mobile Banking": "MB",
    "Internet Banking": "IB",
    "Teller": "TELLER",
    "EDC / Mesin Kasir": "EDC",
    "Call Center / IVR,DIGITAL": "CS",
}
CHANNEL_CATEGORIES = {
    "PHYSICAL": ("ATM", "TELLER", "EDC"),
    "DIGITAL": ("MB", "IB", "CS"),
}


def _first_match(conditions: Mapping[str, str], default: str | None) -> Column:
    """Build a CASE expression that returns the label of the first matching SQL condition."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in conditions.items()
    )
    else_clause = f"ELSE '{default}'" if default else ""
    return F.expr(f"CASE {when_clauses} {else_clause} END")


def _upper_bound_conditions(
    column: str, upper_bounds: Mapping[str, int]
) -> dict[str, str]:
    return {label: f"{column} < {bound}" for label, bound in upper_bounds.items()}


def credit_band(score: str) -> Column:
    """Bucket a credit score into bands from ``Poor`` to ``Exceptional``."""
    return _first_match(_upper_bound_conditions(score, CREDIT_BANDS), "Exceptional")


def salary_band(monthly_salary: str) -> Column:
    """Bucket a monthly salary into bands from ``Low`` to ``High``."""
    return _first_match(_upper_bound_conditions(monthly_salary, SALARY_BANDS), "High")


def age_group(age: str) -> Column:
    """Bucket an age in completed years into groups from ``Young`` to ``Elder``."""
    return _first_match(_upper_bound_conditions(age, AGE_GROUPS), "Elder")


def balance_band(balance: str) -> Column:
    """Bucket a balance as ``Zero``, or from ``Low`` (including overdrafts) to ``Very High``."""
    return _first_match(
        {"Zero": f"{balance} = 0", **_upper_bound_conditions(balance, BALANCE_BANDS)},
        "Very High",
    )


def fraud_level(score_text: str) -> Column:
    """Classify a staged score string as ``HIGH``, ``MEDIUM`` or ``LOW``.

    The score is truncated to four decimal places, since rounding could push it over a threshold.
    """
    score = rf"try_cast(regexp_replace({score_text}, r'(\.\d{{4}})\d+', '$1') AS decimal(18,4))"
    conditions = {
        level: f"{score} >= {min_score}" for level, min_score in FRAUD_LEVELS.items()
    }
    return _first_match(conditions, "LOW")


def account_type(product_name: str) -> Column:
    """Derive the account type from a keyword in the product name (case-sensitive)."""
    conditions = {
        label: f"contains({product_name}, '{keyword}')"
        for keyword, label in ACCOUNT_TYPES.items()
    }
    return _first_match(conditions, UNCLASSIFIED)


def branch_type(branch_code: str) -> Column:
    """Derive the branch type from a substring of the branch code (case-sensitive)."""
    conditions = {
        label: f"contains({branch_code}, '{label}')" for label in BRANCH_TYPES
    }
    return _first_match(conditions, UNCLASSIFIED)


def channel_code(channel_name: str) -> Column:
    """Map a channel name to its standard code."""
    conditions = {
        code: f"{channel_name} = '{name}'" for name, code in CHANNEL_CODES.items()
    }
    return _first_match(conditions, UNCLASSIFIED)


def channel_category(code: str) -> Column:
    """Map a channel code to ``PHYSICAL`` or ``DIGITAL``, or to SQL null if it is unknown."""
    conditions = {
        category: f"{code} IN {codes}" for category, codes in CHANNEL_CATEGORIES.items()
    }
    return _first_match(conditions, None)


def is_digital(category: str) -> Column:
    """Return true if the category is ``DIGITAL``. Never null."""
    return F.col(category).eqNullSafe("DIGITAL")
