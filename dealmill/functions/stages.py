"""Deal stage constants and column expressions.

Analytics queries match stages exactly, which allows predicate pushdown to the Parquet scan.
Ingestion jobs use ``standard_stage`` to normalise stage names first.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, col, lit, when

from dealmill.functions.columns import ColumnOrName, as_column

# Stage names in sales pipeline order.
STAGE_ORDER = (
    "Lead",
    "Qualified",
    "Proposal",
    "Negotiation",
    "Closed Won",
    "Closed Lost",
)
IN_PROGRESS = "In Progress"

WON, LOST = STAGE_ORDER[-2:]
FUNNEL = STAGE_ORDER[:-1]
OPEN_STAGES = (*STAGE_ORDER[:-2], IN_PROGRESS)
STANDARD_STAGES = (*STAGE_ORDER, IN_PROGRESS)


def is_won() -> Column:
    return col("stage") == WON


def is_lost() -> Column:
    return col("stage") == LOST


def is_closed() -> Column:
    return col("stage").isin(WON, LOST)


def is_open() -> Column:
    """Return true for deals that are neither won nor lost, including those with a null stage."""
    return col("stage").isNull() | ~is_closed()


def stage_position(
    stages: Sequence[str] = STAGE_ORDER, stage: ColumnOrName = "stage"
) -> Column:
    """Return the stage's 1-based position in ``stages``, or 0 if it is null or not listed."""
    position = array_position(lit(list(stages)), as_column(stage))
    return coalesce(position, lit(0)).cast("int")


def standard_stage(stage: ColumnOrName = "stage") -> Column:
    """Normalise a stage to its canonical name, leaving unrecognised values unchanged.

    Matching ignores ASCII case and leading, trailing or repeated spaces, but no other whitespace.
    """
    raw_stage = as_column(stage)
    canonical = when(raw_stage.isin(*STANDARD_STAGES), raw_stage)
    for name in STANDARD_STAGES:
        canonical = canonical.when(
            raw_stage.rlike(rf"(?i)\A *{name.replace(' ', ' +')} *\z"), name
        )
    return canonical.otherwise(raw_stage)


def deal_status() -> Column:
    """Map the stage to Won or Lost, defaulting to In Progress."""
    return when(is_won(), "Won").when(is_lost(), "Lost").otherwise(IN_PROGRESS)
