"""Display formatting for report and dashboard values."""

from pyspark.sql import Column
from pyspark.sql.functions import bround, concat, date_format, format_number, lit
from pyspark.sql.types import DecimalType

from dealmill.functions.columns import ColumnOrName, as_column
from dealmill.functions.ratios import ratio


def dollars(amount: ColumnOrName) -> Column:
    """Format an amount as whole dollars using half-even rounding, e.g. ``$1,234,567``."""
    return concat(lit("$"), format_number(bround(amount, 0), 0))


def thousands(amount: ColumnOrName) -> Column:
    """Format an amount in thousands of dollars, e.g. ``$11.5K``."""
    return _format_compact_currency(amount, unit=1_000, decimals=1, suffix="K")


def millions(amount: ColumnOrName) -> Column:
    """Format an amount in millions of dollars, e.g. ``$1250.30M``."""
    return _format_compact_currency(amount, unit=1_000_000, decimals=2, suffix="M")


def percent_label(value: ColumnOrName) -> Column:
    return concat(as_column(value).cast("string"), lit("%"))


def month_label(day: ColumnOrName) -> Column:
    """Format a date as month and year, e.g. ``Jan 2024``."""
    return date_format(day, "MMM yyyy")


def date_label(day: ColumnOrName) -> Column:
    """Format a date in long form, e.g. ``December 31, 2024``."""
    return date_format(day, "MMMM dd, yyyy")


def _format_compact_currency(
    amount: ColumnOrName, unit: int, decimals: int, suffix: str
) -> Column:
    scaled = ratio(amount, lit(unit), DecimalType(22, decimals))
    return concat(lit("$"), scaled.cast("string"), lit(suffix))
