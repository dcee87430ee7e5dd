"""An injectable run clock that makes loads reproducible."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Clock:
    """A run's reference date for ages and inactivity (``as_of``) and load time (``loaded_at``)."""

    as_of: date
    loaded_at: datetime

    @classmethod
    def at(cls, loaded_at: datetime) -> "Clock":
        """Create a clock whose as-of date is the load date."""
        return cls(loaded_at.date(), loaded_at)

    @classmethod
    def now(cls) -> "Clock":
        return cls.at(datetime.now().replace(microsecond=0))

    @property
    def stamp(self) -> Column:
        """The load time as a ``timestamp_ntz`` literal, independent of time zone settings."""
        return F.lit(self.loaded_at.isoformat(" ")).cast("timestamp_ntz")


# Named queries default to the 2025 year-end close run.
YEAR_END_CLOSE = Clock.at(datetime(2026, 1, 1, 1))
AS_OF = YEAR_END_CLOSE.as_of
FIRST_DAY = date(2023, 1, 1)
LAST_DAY = date(2025, 12, 31)
