"""Date keys, financial years and the reporting calendar."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

APRIL = 4


def date_key(day: Column | str) -> Column:
    """Convert a date column to an integer yyyyMMdd key."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def date_to_key(day: date) -> int:
    return day.year * 10_000 + day.month * 100 + day.day


def key_to_date(key: int) -> date:
    return date(key // 10_000, key // 100 % 100, key % 100)


def financial_year_start(day: Column | str, first_month: int = APRIL) -> Column:
    """Return the calendar year in which the date's financial year starts."""
    return F.year(day) - (F.month(day) < first_month).cast("int")


def financial_year_label(start_year: Column) -> Column:
    """Format a financial year label such as "2025-2026"; null input returns null."""
    return F.concat(
        start_year.cast("string"), F.lit("-"), (start_year + 1).cast("string")
    )


@dataclass(frozen=True)
class Calendar:
    """The inclusive reporting date range. Dates outside it have a null year and month."""

    first_day: date
    last_day: date
    financial_year_first_month: int = APRIL

    def __post_init__(self):
        if self.last_day < self.first_day:
            raise ValueError(
                f"the calendar ends on {self.last_day}, before {self.first_day}"
            )

    def __contains__(self, day: date | None) -> bool:
        return day is not None and self.first_day <= day <= self.last_day

    def year(self, key: str = "date_key") -> Column:
        return (self._covered(key) / 10_000).cast("int")

    def month(self, key: str = "date_key") -> Column:
        return (self._covered(key) / 100).cast("int") % 100

    def _covered(self, key: str) -> Column:
        in_range = F.col(key).between(
            date_to_key(self.first_day), date_to_key(self.last_day)
        )
        return F.when(in_range, F.col(key))
