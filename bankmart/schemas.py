"""Schemas of the bank's source extracts: columns, keys, type conversions and length limits."""

from dataclasses import dataclass, replace

DATE = "date"
TIME = "timestamp_ntz"
MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"
SCORE = "decimal(5,4)"


@dataclass(frozen=True)
class Field:
    """A staging column definition.

    ``converts_to`` is the target type on load, ``width`` is the maximum string length in the
    warehouse, and ``header`` is the CSV header if it differs from ``name``. A ``bookkeeping``
    column holds ingestion metadata rather than business data.
    """

    name: str
    staged_type: str = "string"
    converts_to: str | None = None
    width: int | None = None
    header: str | None = None
    is_flag: bool = False
    bookkeeping: bool = False


@dataclass(frozen=True)
class Extract:
    """A staging table definition. No constraints are enforced: keys may be null or duplicated."""

    name: str
    key: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def content_columns(self) -> list[str]:
        return [field.name for field in self.fields if not field.bookkeeping]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.staged_type}" for field in self.fields)

    @property
    def conversions(self) -> dict[str, str]:
        return {
            field.name: field.converts_to for field in self.fields if field.converts_to
        }

    @property
    def widths(self) -> dict[str, int]:
        return {field.name: field.width for field in self.fields if field.width}

    @property
    def flags(self) -> list[str]:
        return [field.name for field in self.fields if field.is_flag]


BRANCHES = Extract(
    "stg_branches",
    "branch_id",
    (
        Field("branch_id", "bigint"),
        Field("branch_code", width=20),
        Field("branch_name", width=150),
        Field("city", width=100),
        Field("province", width=100),
        Field("region", width=150),
        Field("branch_type"),
        Field("open_date", converts_to=DATE),
        Field("is_active", is_flag=True),
    ),
)

CHANNELS = Extract(
    "stg_channels",
    "channel_id",
    (
        Field("channel_id", "bigint"),
        Field("channel_code"),
        Field("channel_name", width=60),
        Field("channel_category"),
        Field("is_digital"),
        Field("description", width=255),
    ),
)

DATES = Extract(
    "stg_dates",
    "full_date",
    (
        Field("date_id", "bigint"),
        Field("full_date", converts_to=DATE),
        Field("year", "int"),
        Field("quarter", "smallint"),
        Field("month", "smallint"),
        Field("month_name"),
        Field("week_of_year", "int"),
        Field("day_of_month", "int"),
        Field("day_of_week", "smallint"),
        Field("day_name"),
        Field("is_weekend"),
        Field("is_holiday"),
    ),
)

HOLIDAYS = Extract(
    "bank_holidays",
    "holiday_date",
    (Field("holiday_date", DATE), Field("holiday_name")),
)

CUSTOMERS = Extract(
    "stg_customers",
    "customer_id",
    (
        Field("customer_id", "bigint"),
        Field("customer_code", width=20),
        Field("full_name", width=150),
        Field("gender", width=5),
        Field("birth_date", converts_to=DATE),
        Field("email", width=150),
        Field("phone", width=20),
        Field("segment", width=20),
        Field("job_segment", width=100),
        Field("city", width=100),
        Field("province", width=100),
        Field("registration_date", converts_to=DATE),
        Field("branch_id", "bigint"),
        Field("is_active", is_flag=True),
        Field("credit_score", "smallint"),
        Field("estimated_salary", MONEY),
    ),
)

NEXT_CUSTOMERS = replace(CUSTOMERS, name="stg_customers_next")

ACCOUNTS = Extract(
    "stg_accounts",
    "account_id",
    (
        Field("account_id", "bigint"),
        Field("account_no", width=20),
        Field("account_type"),
        Field("product_name", width=100),
        Field("currency", width=100),
        Field("open_date", converts_to=DATE),
        Field("close_date", converts_to=DATE),
        Field("status", width=20),
        Field("interest_rate", width=20),
        Field("customer_id", "bigint"),
        Field("branch_id", "bigint"),
    ),
)

TRANSACTIONS = Extract(
    "stg_transactions",
    "transaction_id",
    (
        Field("transaction_id", "bigint"),
        Field("transaction_code", width=50),
        Field("account_id", "bigint"),
        Field("customer_id", "bigint"),
        Field("branch_id", "bigint"),
        Field("channel_id", "bigint"),
        Field("transaction_date", converts_to=DATE),
        Field("transaction_at", converts_to=TIME),
        Field("transaction_type", width=50),
        Field("amount", converts_to=MONEY),
        Field("balance_before", converts_to=MONEY),
        Field("balance_after", converts_to=MONEY),
        Field("status", width=20),
        Field("reference_no", width=50),
    ),
)

FRAUDS = Extract(
    "stg_frauds",
    "transaction_id",
    (
        Field("transaction_id", "bigint"),
        Field("transaction_code", width=50),
        Field("is_fraud", is_flag=True),
        Field("fraud_type", width=50),
        Field("fraud_score", converts_to=SCORE),
        Field("flagged_at", converts_to=TIME),
    ),
)

CHURN = Extract(
    "churn_staging",
    "customer_id",
    (
        Field("row_number", "bigint", header="RowNumber", bookkeeping=True),
        Field("customer_id", "bigint", header="CustomerId"),
        Field("surname", width=100, header="Surname"),
        Field("credit_score", "smallint", header="CreditScore"),
        Field("geography", width=50, header="Geography"),
        Field("gender", width=10, header="Gender"),
        Field("age", "smallint", header="Age"),
        Field("tenure", "smallint", header="Tenure"),
        Field("balance", MONEY, header="Balance"),
        Field("num_of_products", "smallint", header="NumOfProducts"),
        Field("has_cr_card", "smallint", header="HasCrCard"),
        Field("is_active_member", "smallint", header="IsActiveMember"),
        Field("estimated_salary", MONEY, header="EstimatedSalary"),
        Field("exited", "smallint", header="Exited"),
    ),
)

FEED = Extract(
    "trx_raw",
    "transaction_id",
    (
        Field("line_no", "bigint", bookkeeping=True),
        Field("file_date", DATE, bookkeeping=True),
        Field("transaction_id", width=20, header="TransactionID"),
        Field("account_id", width=20, header="AccountID"),
        Field("transaction_amount", converts_to=MONEY, header="TransactionAmount"),
        Field("transaction_date", converts_to=TIME, header="TransactionDate"),
        Field("transaction_type", width=50, header="TransactionType"),
        Field("location", width=100, header="Location"),
        Field("device_id", width=20, header="DeviceID"),
        Field("ip_address", width=45, header="IP Address"),
        Field("merchant_id", width=20, header="MerchantID"),
        Field("channel", width=50, header="Channel"),
        Field("customer_age", converts_to="smallint", header="CustomerAge"),
        Field("customer_occupation", width=100, header="CustomerOccupation"),
        Field("transaction_duration", converts_to="int", header="TransactionDuration"),
        Field("login_attempts", converts_to="smallint", header="LoginAttempts"),
        Field("account_balance", converts_to=MONEY, header="AccountBalance"),
        Field(
            "previous_transaction_date",
            converts_to=TIME,
            header="PreviousTransactionDate",
        ),
    ),
)
