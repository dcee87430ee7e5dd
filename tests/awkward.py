"""Small synthetic test extracts with a high proportion of edge cases.

Values are sampled from small pools to produce duplicate keys, tied measures and timestamps on, or
one microsecond from, time window boundaries. Any column may be null.
"""

import random
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from bankmart import schemas
from bankmart.schemas import Extract, Field
from tests.support import staged

ROW_COUNTS = {
    schemas.BRANCHES: 30,
    schemas.CHANNELS: 20,
    schemas.DATES: 40,
    schemas.HOLIDAYS: 5,
    schemas.CUSTOMERS: 120,
    schemas.NEXT_CUSTOMERS: 20,
    schemas.ACCOUNTS: 90,
    schemas.TRANSACTIONS: 2_500,
    schemas.FRAUDS: 700,
    schemas.CHURN: 80,
    schemas.FEED: 900,
}

_DAYS = [
    "2023-12-31",
    " 2024-1-2",
    "2024-01-02",
    "2024-03-10",
    "2024-12-30",
    "2025-03-10",
]
_DAYS += [
    "2025-07-05",
    "2025-07-06",
    "2025-11-30",
    "2025-12-01",
    "2026-01-01",
    "2026-01-02",
]
_BASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 1, 50),
    datetime(2024, 12, 31, 23, 30),
    datetime(2025, 12, 25),
]
_GAP_SECONDS = [0, 0, 120, 120, 240, 600, 900, 1_800, 3_600, 168 * 3_600]

_EDGE_CASE_AMOUNTS = ["-5", "-5", "-7", "0", "20", "900", "4E2", "9" * 15, "1.250,50"]
_OTHER_TRANSACTION_TYPES = (
    "KREDIT TARIK_TUNAI SETOR_TUNAI TRANSFER_IN TRANSFER_OUT PEMBAYARAN debit".split()
)

_VALUES_BY_TYPE = {
    schemas.DATE: [*_DAYS * 3, "2023-02-30", "", "04/11/2023", " 31/12/2024"],
    schemas.MONEY: ["10", " 10.00 ", "10.004"] * 12 + _EDGE_CASE_AMOUNTS,
    schemas.SCORE: ["0.89996", "0.9", ".75", "0.74996", "-1", "9.99996", "high"],
    "smallint": ["1", "2", "3", "3.0", "3.5", "70000", ""],
    "int": ["30", "+45.", "9999999999"],
}
_VALUES_BY_COLUMN = {
    "branch_id": [1, 1, 2, 3, 4, 6, 7, 8, -5],
    "channel_id": [1, 1, 1, 1, 2, 3, 4, 5, 9],
    "customer_id": [1] * 15 + list(range(-2, 45)),
    "account_id": [1] * 40 + list(range(-2, 60)),
    "transaction_id": [*range(-20, 1_800), *[2**62] * 40],
    "transaction_type": ["DEBIT"] * 5 + _OTHER_TRANSACTION_TYPES,
    "branch_code": ["KCU-1", "KCP-KK", "kk"],
    "channel_code": ["MB", "ATM", "mb"],
    "channel_name": ["ATM", "Teller", "Call Center / IVR"],
    "channel_category": ["DIGITAL", "PHYSICAL"],
    "product_name": ["Tabungan", "Giro Deposito", "giro", "", "Giro"],
    "account_no": ["", "007", *map(str, range(150))],
    "interest_rate": ["2.5", " -1 ", "2,5%", "1e2"],
    "birth_date": ["1900-01-01", "1900-1-1", "2000-02-29", "2027-06-01"],
    "full_name": [
        "Ana Lié",
        " ana  LIE ",
        "Ana L😀e",
        "Anna Lie",
        "B",
        "Bo",
        "  ",
        "x" * 151,
    ],
    "email": [
        "N/A",
        " A@x.example",
        "a@X.example",
        *(f"{n}@x.example" for n in range(60)),
    ],
    "phone": ["000", "0-12", "012", "12", *map(str, range(100, 160))],
}
_FEED_VALUES_BY_COLUMN = {
    "transaction_id": [
        "",
        " t1",
        "t" * 21,
        *(f"{c}{n}" for c in "tT" for n in range(350)),
    ],
    "account_id": ["A"] * 30 + ["a", "é", "😀", "", *(f"A{n}" for n in range(40))],
    "device_id": ["kiosk", "A", *(f"D{n}" for n in range(2_500))],
    "login_attempts": ["5", *_VALUES_BY_TYPE["smallint"] * 15],
}


def _random_timestamp(rng: random.Random) -> str:
    offset = timedelta(
        seconds=sum(rng.choices(_GAP_SECONDS, k=2)), microseconds=rng.choice([0, 0, 1])
    )
    valid_timestamp = (rng.choice(_BASE_TIMESTAMPS) + offset).isoformat(
        rng.choice(" T")
    )
    return rng.choice(
        [valid_timestamp] * 80
        + ["", "3/10/2024 02:30", "13/3/2024 02:30:05", "3/10/2024"]
    )


def _random_value(rng: random.Random, extract: Extract, field: Field):
    if field.staged_type == schemas.DATE:
        return rng.choice(["2025-06-30", "2025-07-01", "2025-12-25", "2024-03-10"])
    if rng.random() < (0.7 if field.name == "close_date" else 0.04):
        return None
    if field.converts_to == schemas.TIME:
        return _random_timestamp(rng)
    if field.name == "status":
        default_status = "ACTIVE" if extract == schemas.ACCOUNTS else "SUCCESS"
        return rng.choice([default_status] * 8 + [default_status.lower(), "FAILED"])
    pool = (
        _FEED_VALUES_BY_COLUMN if extract == schemas.FEED else _VALUES_BY_COLUMN
    ).get(field.name)
    if field.is_flag:
        pool = ["True", "TRUE", "true", "False", " true", "1", ""]
    elif pool is None and field.staged_type != "string":
        pool = [0, 0, 1, 2, 30, 46, 580, 800, -1]
    return rng.choice(
        pool or _VALUES_BY_TYPE.get(field.converts_to) or ["a", "a", "B", "é", ""]
    )


def write_awkward_extracts(spark: SparkSession, folder: str, seed: int = 0) -> None:
    """Write all extracts as Parquet. Next month's customer snapshot overlaps the current one."""
    rng, rows_by_extract = random.Random(seed), {}
    for extract, count in ROW_COUNTS.items():
        rows_by_extract[extract] = [
            {
                **{
                    field.name: _random_value(rng, extract, field)
                    for field in extract.fields
                },
                "line_no": n,
            }
            for n in rng.sample(range(count), count)
        ]
    rows_by_extract[schemas.NEXT_CUSTOMERS] += rows_by_extract[schemas.CUSTOMERS][:80]
    for extract, rows in rows_by_extract.items():
        staged(spark, extract, rows).write.parquet(f"{folder}/{extract.name}.parquet")


def write_empty_extracts(spark: SparkSession, folder: str) -> None:
    for extract in ROW_COUNTS:
        staged(spark, extract, []).write.parquet(f"{folder}/{extract.name}.parquet")
