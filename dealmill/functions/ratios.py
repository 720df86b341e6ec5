"""Exact decimal ratios. Ties round away from zero, and division by zero returns null."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import lit, try_divide, try_mod
from pyspark.sql.types import DecimalType

from dealmill.functions.columns import ColumnOrName, as_column
from dealmill.schema import PERCENT, RATE


def ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, result_type: DecimalType
) -> Column:
    """Divide two counts or amounts, rounding once to the scale of ``result_type``.

    Decimal division itself rounds, so double rounding could push up a quotient just below a tie.
    Subtracting the remainder first truncates the quotient one digit past the target scale, which
    makes the division exact.
    """
    dividend = as_column(numerator)
    divisor = as_column(denominator)
    truncation_unit = lit(Decimal(1).scaleb(-result_type.scale - 1))
    quotient = try_divide(
        dividend - try_mod(dividend, divisor * truncation_unit), divisor
    )
    return quotient.cast(result_type)


def percent(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    result_type: DecimalType = PERCENT,
) -> Column:
    return ratio(as_column(numerator) * 100, denominator, result_type)


def percent_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percentage change from ``previous`` to ``current``."""
    return percent(as_column(current) - as_column(previous), previous)


def win_rate(won: ColumnOrName = "won", lost: ColumnOrName = "lost") -> Column:
    """Return won deals as a percentage of closed deals. Open deals are excluded."""
    return percent(won, as_column(won) + as_column(lost), RATE)
