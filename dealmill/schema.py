"""Table definitions for the deals dataset: schemas, keys and integrity constraints."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
COUNT = LongType()
TEXT = StringType()
DATE = DateType()
FLAG = BooleanType()
TIMESTAMP = TimestampNTZType()

AMOUNT = DecimalType(12, 2)
TOTAL = DecimalType(22, 2)
PRECISE_MEAN = DecimalType(16, 6)
RATE = DecimalType(4, 1)
PERCENT = DecimalType(26, 1)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. The first column is the primary key.

    Constraints are not enforced by storage; ``operators.rules`` validates them.
    """

    name: str
    schema: StructType
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]


def _build_schema(**types: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in types.items()])


_CLIENT_FIELDS = dict(
    client_name=TEXT,
    industry=TEXT,
    region=TEXT,
    state=TEXT,
    country=TEXT,
    created_at=DATE,
    is_active=FLAG,
)
_DEAL_FIELDS = dict(
    client_id=ID,
    program_id=ID,
    rep_id=ID,
    deal_value=AMOUNT,
    stage=TEXT,
    close_date=DATE,
    created_at=DATE,
    notes=TEXT,
)
_EXTRACT_FIELDS = dict(
    deal_id=ID,
    client_name=TEXT,
    industry=TEXT,
    region=TEXT,
    state=TEXT,
    program=TEXT,
    deal_value=AMOUNT,
    stage=TEXT,
    close_date=DATE,
    rep=TEXT,
)

CLIENTS = Table(
    "client_accounts",
    _build_schema(client_id=ID, **_CLIENT_FIELDS),
    required=("client_id", "client_name"),
    max_lengths={
        "client_name": 150,
        "industry": 80,
        "region": 50,
        "state": 50,
        "country": 50,
    },
    defaults={"country": "USA", "is_active": True},
)
PROGRAMS = Table(
    "programs",
    _build_schema(
        program_id=ID, program_name=TEXT, base_price=DecimalType(10, 2), category=TEXT
    ),
    required=("program_id", "program_name"),
    max_lengths={"program_name": 100, "category": 50},
)
REPS = Table(
    "sales_reps",
    _build_schema(rep_id=ID, full_name=TEXT, email=TEXT, region=TEXT, hire_date=DATE),
    required=("rep_id",),
    max_lengths={"full_name": 100, "email": 150, "region": 50},
)
DEALS = Table(
    "deals",
    _build_schema(deal_id=ID, **_DEAL_FIELDS),
    required=("deal_id",),
    max_lengths={"stage": 30},
)
MONTHLY_KPIS = Table(
    "monthly_kpis",
    _build_schema(
        kpi_id=ID,
        month_year=DATE,
        total_revenue=TOTAL,
        new_clients=COUNT,
        churned=COUNT,
        deals_won=COUNT,
        deals_lost=COUNT,
        avg_deal_size=AMOUNT,
    ),
    required=("kpi_id",),
)
TARGETS = Table(
    "monthly_targets", _build_schema(month_year=DATE, target_revenue=DecimalType(14, 2))
)

CHANGES = Table(
    "deal_changes",
    _build_schema(
        change_id=ID,
        deal_id=ID,
        op=TEXT,
        changed_at=TIMESTAMP,
        received_at=TIMESTAMP,
        **_DEAL_FIELDS,
    ),
    max_lengths=DEALS.max_lengths,
)
SIGNUPS = Table(
    "client_signups",
    _build_schema(signup_id=ID, **_CLIENT_FIELDS, omitted=ArrayType(TEXT)),
    required=("client_name",),
    max_lengths=CLIENTS.max_lengths,
)

EXTRACT = Table("deal_extract", _build_schema(**_EXTRACT_FIELDS))
EXTRACT_LINES = Table(
    "extract_lines", _build_schema(line_id=ID, file_name=TEXT, line_text=TEXT)
)
FLAT_DEALS = Table(
    "flat_deals",
    _build_schema(row_id=ID, **_EXTRACT_FIELDS),
    required=("deal_id", "client_name"),
    max_lengths={
        "client_name": 150,
        "industry": 80,
        "region": 50,
        "state": 50,
        "program": 100,
        "stage": 30,
        "rep": 100,
    },
)

DIMENSIONS = (CLIENTS, PROGRAMS, REPS)
STAR = (DEALS, *DIMENSIONS)
