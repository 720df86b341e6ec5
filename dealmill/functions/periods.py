"""Calendar periods. The fiscal year is the calendar year, and weeks start on Monday."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, date_format, explode, isnotnull, trunc, when

from dealmill.functions.columns import ColumnOrName, as_column

# Default reporting date for the ``run_*`` functions. It is fixed to keep their results
# reproducible; the CLI passes today's date.
DEFAULT_AS_OF = date(2024, 12, 31)

# Period name -> (first month, length in months).
PERIODS = {
    "Q1": (1, 3),
    "Q2": (4, 3),
    "Q3": (7, 3),
    "Q4": (10, 3),
    "H1": (1, 6),
    "H2": (7, 6),
    "FY": (1, 12),
}
DASHBOARD_PERIODS = ("Q3", "Q4", "H2", "FY")


def shift_months(day: date, months: int) -> date:
    """Add ``months`` months to ``day`` and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class Period:
    """A contiguous range of whole calendar months."""

    start: date
    length: int

    @classmethod
    def of(cls, year: int, name: str = "FY") -> Period:
        if name not in PERIODS:
            raise ValueError(
                f"unknown period {name!r}; choose from {', '.join(PERIODS)}"
            )
        first_month, length = PERIODS[name]
        return cls(date(year, first_month, 1), length)

    @classmethod
    def covering(cls, periods: Collection[Period]) -> Period:
        start = min(period.start for period in periods)
        end = max(period.end for period in periods)
        return cls(start, 12 * (end.year - start.year) + end.month - start.month)

    @property
    def end(self) -> date:
        """The exclusive end date, i.e. the first day after the period."""
        return shift_months(self.start, self.length)

    @property
    def months(self) -> list[date]:
        return [shift_months(self.start, offset) for offset in range(self.length)]

    @property
    def previous(self) -> Period:
        """The immediately preceding period of the same length."""
        return Period(shift_months(self.start, -self.length), self.length)

    def holds(self, day: ColumnOrName) -> Column:
        """Check whether ``day`` falls within the period.

        Uses a range predicate, which unlike ``year(day) = ...`` is pushed down to the scan.
        """
        return (as_column(day) >= self.start) & (as_column(day) < self.end)


def explode_by_period(
    df: DataFrame, day: ColumnOrName, periods: Mapping[str, Period]
) -> DataFrame:
    """Emit each row once per period containing ``day``, with the period's name in ``period``."""
    period_names = [when(period.holds(day), name) for name, period in periods.items()]
    return df.withColumn("period", explode(array(*period_names))).filter(
        isnotnull("period")
    )


def month_start(day: ColumnOrName) -> Column:
    return trunc(day, "month")


def week_start(moment: ColumnOrName) -> Column:
    return trunc(as_column(moment).cast("date"), "week")


def month_key(day: ColumnOrName) -> Column:
    """Format a date as a month key, e.g. ``2024-03``."""
    return date_format(day, "yyyy-MM")


def quarter_key(day: ColumnOrName) -> Column:
    """Format a date as a quarter key, e.g. ``2024-Q1``."""
    return date_format(day, "yyyy-'Q'Q")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return exact seconds between two TIMESTAMP_NTZ values, regardless of session time zone."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")
