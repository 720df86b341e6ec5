"""A small dataset sampled from edge-case values, so ties, nulls and boundary values occur often.

All names and malformed lines are synthetic test data.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from dealmill import schema
from dealmill.functions.stages import LOST, OPEN_STAGES, WON
from dealmill.sources.extracts import HEADER

BIG_ID = 2**40
CLIENT_IDS = [0, -3, *range(1, 58), BIG_ID]
NAMES = [
    *[
        "Acme",
        "ACME ",
        "Acne",
        "Acmee",
        "Acmeee",
        "cme",
        "A.c.m.e, Inc",
        "Acme Inc",
        "Ácme",
    ],
    *[
        "Amce",
        "Борей",
        "Бореи",
        "𝒜cme",
        'The "Q" Co',
        "back\\slash",
        "two\nlines",
        "cr\rlf\r\n",
    ],
    *[" pad ", "", "!!", "a", "b", "ab", "#1", "x" * 150, "x" * 151, "🌿" * 150],
    *["y" * 64, "y" * 65],
]
STAGES = [
    *[WON] * 12,
    *[LOST] * 5,
    *OPEN_STAGES * 2,
    *[
        None,
        "",
        "closed won",
        " Closed  Won ",
        "Closed\tWon",
        "LEAD",
        "On Hold",
        "s" * 31,
    ],
]
VALUES = [
    None,
    *"0.00 0.01 -250.50 100.00 100.00 700.00 1000.50 1600.00 98765.43".split(),
]
DAYS = [
    *[None, None, "2015-01-01", "2021-06-15", "2022-12-31", "2023-01-01", "2023-12-31"],
    *[
        "2024-01-01",
        "2024-02-29",
        "2024-03-30",
        "2024-03-31",
        "2024-06-30",
        "2024-07-01",
    ],
    *["2024-09-30", "2024-10-01", "2024-12-31"],
    *["2025-01-01", "2025-02-10", "2025-12-31", "2026-01-01"],
]
REGIONS = [
    None,
    "",
    "East",
    "east",
    "East ",
    "West",
    "Île",
    "North",
    "Others",
    "r" * 51,
]
PROGRAM_NAMES = [
    *["Plumbline Audit"] * 2,
    "Core",
    "core",
    "",
    'A "B", C',
    "p" * 101,
    "Idle",
]
REP_NAMES = [None, "", "Kim Vo", "Kim Vo", "kim vo", "Ola Ek", "n" * 101]
FILE_NAMES = ["a.csv", "a.csv", "b +%20=é.csv", "_x/y.csv", ""]
OMITTED_COLUMN_SETS = [[], ["country"], ["is_active", "country"], ["region", None]]
BAD_FIELDS = {
    0: ["", "x1", "-1", " 1", "1" * 19, "١٢"],
    1: ['a"b', '"open', '"a"b', "one,more", "two\nlines"],
    6: ["tbd", "$900", "1.234", "1e3", "+1", ".5", "5.", "12345678901"],
    8: ["2024-02-30", "03/14/2024", "2024-1-1", "0000-01-01", "2024-01-01 "],
}


class RowGenerator(Random):
    """Generates random full or partial rows as dicts."""

    def day(self):
        text = self.choice(DAYS)
        return text and date.fromisoformat(text)

    def amount(self):
        text = self.choice(VALUES)
        return text and Decimal(text)

    def firm(self):
        return {
            "client_name": self.choice(NAMES),
            "industry": self.choice(
                [None, "", "Packaging", "Packaging", "packaging", "All"]
            ),
            "region": self.choice(REGIONS),
            "state": self.choice([None, "", "NY", "NY", "NY", "CA"]),
        }

    def client(self):
        return {
            **self.firm(),
            "country": self.choice([None, "USA", "usa"]),
            "created_at": self.day(),
            "is_active": self.choice([None, True, False]),
        }

    def signup(self):
        name_override = {"client_name": None} if self.random() < 0.25 else {}
        return {
            **self.client(),
            **name_override,
            "omitted": self.choice(OMITTED_COLUMN_SETS),
        }

    def rep(self):
        return {
            "full_name": self.choice(REP_NAMES),
            "region": self.choice(REGIONS[:4]),
            "hire_date": self.day(),
        }

    def outcome(self):
        return {
            "deal_value": self.amount(),
            "stage": self.choice(STAGES),
            "close_date": self.day(),
        }

    def deal(self):
        frequent_client_id = self.choice([*CLIENT_IDS[:12], None, BIG_ID + 1])
        notes = "n" * 40_000 if self.random() < 0.02 else "ok"
        return {
            "client_id": self.choice([1, frequent_client_id, self.choice(CLIENT_IDS)]),
            "program_id": self.choice([None, 1, 1, 2, 3, 4, 5, 6, 7, 99]),
            "rep_id": self.choice([None, 99, 1, 1, *range(1, 14)]),
            "created_at": self.day(),
            "notes": self.choice([None, "", ' "é"\t\n', notes]),
            **self.outcome(),
        }

    def change(self):
        day_offset = timedelta(days=self.choice([0, 1, 3, 30, 33, 49, 56, 63, 70]))
        one_microsecond = timedelta(microseconds=1)
        zero = timedelta()
        one_day = timedelta(days=1)
        time_offset = self.choice([zero, zero, one_microsecond, timedelta(hours=5.5)])
        changed_at = datetime(2025, 1, 5, 2, 30) + day_offset + time_offset
        delay = self.choice(
            [zero, one_day, one_day + one_microsecond, one_day * self.randrange(30)]
        )
        return {
            "deal_id": self.choice([7, self.randrange(60), self.randrange(900, 950)]),
            "op": self.choice(
                ["insert", "update", "update", "update", "delete", "DELETE"]
            ),
            "changed_at": changed_at,
            "received_at": changed_at + delay,
            **self.deal(),
        }

    def record(self, clients):
        existing_client = self.choice(clients)
        return {
            **self.choice(
                [
                    existing_client,
                    existing_client,
                    self.firm(),
                    {**self.firm(), "client_name": None},
                ]
            ),
            "deal_id": self.choice([None, 7, 7, *self.sample(range(380, 440), 5)]),
            "program": self.choice([None, "New", *PROGRAM_NAMES]),
            "rep": self.choice(["Al Bo", *REP_NAMES]),
            **self.outcome(),
        }

    def line(self, clients):
        record = self.record(clients)
        fields = [self.csv_field(record[name]) for name in schema.EXTRACT.columns]
        if self.random() < 0.3:
            field_index = self.choice(list(BAD_FIELDS))
            fields[field_index] = self.choice(BAD_FIELDS[field_index])
        text = ",".join(fields)
        text = self.choice(
            [*[text] * 20, "", " ", HEADER, text[: len(text) // 2], text + "\n"]
        )
        return {"file_name": self.choice(FILE_NAMES), "line_text": text}

    def csv_field(self, value):
        text = "" if value is None else str(value)
        is_quoted = set(text) & set(',"\r\n') or self.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if is_quoted else text


def generate_edge_case_tables(seed: int) -> dict[schema.Table, list[dict]]:
    generator = RowGenerator(seed)
    clients = [{"client_id": key, **generator.client()} for key in CLIENT_IDS]
    reps = [{"rep_id": key, **generator.rep()} for key in range(1, 17)]
    programs = [
        {"program_id": key, "program_name": name, "base_price": generator.amount()}
        for key, name in enumerate(PROGRAM_NAMES, start=1)
    ]
    deals = [{"deal_id": key, **generator.deal()} for key in [*range(-2, 400), BIG_ID]]
    duplicate_deals = [
        {
            **generator.choice(deals[:9]),
            "deal_id": key,
            "stage": generator.choice(STAGES),
        }
        for key in range(500, 540)
    ]
    targets = [
        {"month_year": date(year, month, day), "target_revenue": generator.amount()}
        for year in (2024, 2025)
        for month, day in [(1, 1), (2, 1), (2, 15), (5, 1), (10, 1), (12, 1)]
    ]
    changes = [{"change_id": key, **generator.change()} for key in range(400)]
    signups = [{"signup_id": key, **generator.signup()} for key in range(60)]

    def denormalize_deal(deal):
        client, program, rep = (
            next((row for row in rows if row[key] == deal[key]), {})
            for key, rows in {
                "client_id": clients,
                "program_id": programs,
                "rep_id": reps,
            }.items()
        )
        return (
            client
            | deal
            | {"program": program.get("program_name"), "rep": rep.get("full_name")}
        )

    records = [generator.record(clients) for _ in range(120)] + list(
        map(denormalize_deal, deals[20:60])
    )
    records += generator.choices(records, k=20)
    return {
        schema.DEALS: deals + duplicate_deals,
        schema.CLIENTS: clients,
        schema.PROGRAMS: programs,
        schema.REPS: reps,
        schema.TARGETS: targets,
        schema.CHANGES: changes + generator.choices(changes, k=30),
        schema.FLAT_DEALS: [{**row, "row_id": key} for key, row in enumerate(records)],
        schema.EXTRACT_LINES: [
            {"line_id": key, **generator.line(clients)} for key in range(400)
        ],
        schema.SIGNUPS: signups + signups[:9],
    }
