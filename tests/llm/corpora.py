"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import random
import re
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.helpers import make_df

DOCUMENT_COLUMNS = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu är ñe".split()

# Column names the operators use internally, plus one that looks like a nested field.
CLASHING_NAMES = """
    a b bucket buckets component count distance findings ids kept length line_id node offset piece
    redacted row score shard size spans start text_id tokens turns vector words x row.text
""".split()


def generate_text(seed: int, num_words: int, per_line: int | None = None) -> str:
    """Generate sentences of synthetic words. Texts with different seeds share no passages."""
    rng = random.Random(seed)
    parts = []
    for i in range(num_words):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        word = word.capitalize() if i % 9 == 0 else word + "." * (i % 9 == 8)
        parts.append(
            word + ("\n" if per_line and i % per_line == per_line - 1 else " ")
        )
    return "".join(parts).rstrip()


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{position}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, non-ASCII and long texts, with null and duplicate IDs and rows."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "Ünï ΣΊΣΥΦΟΣ İ 漢字かな 👩‍👩‍👧 é a b c d \x00 \x1f \x85 it's 12½"),
        (9005, generate_text(9005, 30_000, per_line=500)),
        (9006, "x" * 5_000),
        (9007, generate_text(9007, 80)),
        (9007, generate_text(9007, 80)),
        (9007, generate_text(9008, 80)),
        (None, generate_text(9009, 80)),
        (None, None),
        (-(2**63), "one"),
    ]


def documents(spark, rows):
    """Build a documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    padded_rows = [
        (*row, None, None)[:4] + (row[1] and len(row[1]) or None,) for row in rows
    ]
    return make_df(spark, DOCUMENT_COLUMNS, padded_rows)


def with_clashing_columns(df):
    missing_names = [name for name in CLASHING_NAMES if name not in df.columns]
    return df.withColumns({name: lit("other") for name in missing_names})


def read_table_rows(data_dir, name="documents"):
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def run_corpus_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).fetchall()


def brute_force_components(num_nodes: int, is_linked) -> list[int]:
    """Label each node with the smallest index in its connected component, checking all pairs."""
    labels = list(range(num_nodes))
    for j in range(num_nodes):
        for i in range(j):
            if labels[i] != labels[j] and is_linked(i, j):
                low, high = sorted((labels[i], labels[j]))
                labels = [low if label == high else label for label in labels]
    return labels
