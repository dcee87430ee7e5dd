"""Date and timestamp helpers, independent of the session time zone and locale."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Indonesian month and weekday names, starting from January and Monday.
MONTH_NAMES = "Januari Februari Maret April Mei Juni Juli Agustus September Oktober November Desember"
DAY_NAMES = "Senin Selasa Rabu Kamis Jumat Sabtu Minggu"


def _date_key_sql(date_col: str) -> str:
    return (
        f"(year({date_col}) * 10000 + month({date_col}) * 100 + dayofmonth({date_col}))"
    )


def date_key(date_col: str) -> Column:
    """Return the date as a ``yyyyMMdd`` integer key."""
    return F.expr(_date_key_sql(date_col))


def month_start(column: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of the month."""
    return F.trunc(F.to_date(column), "month")


def month_index(date_col: str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.expr(f"year({date_col}) * 12 + month({date_col})")


def hour_start(time: str) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    return F.expr(
        f"cast(date({time}) AS timestamp_ntz) + make_dt_interval(0, hour({time}))"
    )


def interval_seconds(seconds: int) -> Column:
    """Return an interval literal for the given number of seconds."""
    return F.expr(f"INTERVAL {seconds:d} SECONDS")


def epoch_micros(time: str) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch."""
    elapsed = f"{time} - TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    return F.expr(f"bigint(cast({elapsed} AS decimal(18,6)) * 1000000)")


def age_years(birth_date: str, as_of: date) -> Column:
    """Return age in completed years. A 29 February birthday falls on 1 March in non-leap years."""
    return F.expr(f"smallint(({as_of:%Y%m%d} - {_date_key_sql(birth_date)}) div 10000)")


def calendar_columns(date_col: str) -> list[Column]:
    """Return all date dimension columns that can be derived from the date alone.

    ``week_of_year`` is the ISO week, and ``day_of_week`` runs from 1 (Monday) to 7 (Sunday).
    """
    columns = {
        "date_id": _date_key_sql(date_col),
        "full_date": date_col,
        "year": f"year({date_col})",
        "quarter": f"smallint(quarter({date_col}))",
        "month": f"smallint(month({date_col}))",
        "month_name": f"split('{MONTH_NAMES}', ' ')[month({date_col}) - 1]",
        "week_of_year": f"weekofyear({date_col})",
        "day_of_month": f"dayofmonth({date_col})",
        "day_of_week": f"smallint(weekday({date_col}) + 1)",
        "day_name": f"split('{DAY_NAMES}', ' ')[weekday({date_col})]",
        "is_weekend": f"weekday({date_col}) >= 5",
    }
    return [F.expr(f"{expr} AS {name}") for name, expr in columns.items()]
