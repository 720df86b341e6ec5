"""Aggregate expressions over deals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import DecimalType

from dealmill.functions.columns import ColumnOrName, as_column
from dealmill.functions.ratios import ratio
from dealmill.functions.stages import is_lost, is_won
from dealmill.schema import TOTAL

OUTCOME_COLUMNS = ("won", "lost", "valued", "revenue")


def amount_or_zero(amount: ColumnOrName) -> Column:
    """Cast an amount to the ``TOTAL`` type, replacing null with 0."""
    return coalesce(as_column(amount), lit(0)).cast(TOTAL)


def total(amount: ColumnOrName = "deal_value") -> Column:
    """Sum an amount column, returning 0 if there are no non-null values."""
    return amount_or_zero(F.sum(amount))


def tally(count: ColumnOrName) -> Column:
    """Sum a count column, returning 0 if there are no non-null values."""
    return coalesce(F.sum(count), lit(0))


def mean(value: ColumnOrName, result_type: DecimalType) -> Column:
    """Compute the mean of the non-null values using exact decimal arithmetic."""
    return ratio(F.sum(value), F.count(value), result_type)


def won_value() -> Column:
    return when(is_won(), col("deal_value"))


def outcome_aggregates(weight: ColumnOrName | None = None) -> list[Column]:
    """Return the additive measures used to derive revenue, average deal size and win rate.

    ``valued`` counts won deals with a non-null value. A ``weight`` of -1 retracts a deal.
    """
    multiplier = lit(1) if weight is None else as_column(weight)
    return [
        tally(when(is_won(), multiplier)).alias("won"),
        tally(when(is_lost(), multiplier)).alias("lost"),
        tally(when(won_value().isNotNull(), multiplier)).alias("valued"),
        total(won_value() if weight is None else won_value() * multiplier).alias(
            "revenue"
        ),
    ]


def outcome_rollups() -> list[Column]:
    """Roll up ``outcome_aggregates`` to a coarser grain."""
    counts = [tally(name).alias(name) for name in ("won", "lost", "valued")]
    return [*counts, total("revenue").alias("revenue")]
