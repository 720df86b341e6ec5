"""Read and parse the denormalized CSV extract: ten columns per deal, with names instead of IDs.

Spark's built-in CSV reader repairs misplaced quotes and rounds amounts with excess precision. These
must be rejected in field office files, so each line is validated against a strict grammar and
invalid lines are tagged with a rejection reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    split,
    struct,
    substring,
    url_decode,
    when,
)

from dealmill.functions.columns import ColumnOrName, any_of, as_column
from dealmill.schema import EXTRACT
from dealmill.sources.store import CSV_OPTIONS

HEADER = ",".join(EXTRACT.columns)

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_DEAL_ID = r"\A[0-9]{1,18}\z"
_ANY_ID = r"\A-?[0-9]{1,19}\z"
_AMOUNT = r"\A-?[0-9]{1,10}(?:\.[0-9]{1,2})?\z"
_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_lines(lines: DataFrame, allow_any_id: bool = False) -> DataFrame:
    """Parse ``line_text``, adding the ten typed columns and a ``problem`` column.

    Empty lines and headers are skipped. ``problem`` identifies the first failed check (``fields``,
    ``deal_id``, ``deal_value`` or ``close_date``). Invalid lines have nulls in all ten columns, and
    only they retain their raw text. IDs must have 1 to 18 digits unless ``allow_any_id`` is set,
    which accepts any bigint.
    """
    line = col("line_text")
    deal_id, amount, day = map(_unquote, ("deal_id", "deal_value", "close_date"))
    raw_fields = [
        get("_fields", index).alias(name) for index, name in enumerate(EXTRACT.columns)
    ]
    is_valid_id = deal_id.rlike(_ANY_ID if allow_any_id else _DEAL_ID)
    rejection_reason = (
        when(~array_size("_fields").eqNullSafe(len(raw_fields)), "fields")
        .when(deal_id.try_cast("bigint").isNull() | ~is_valid_id, "deal_id")
        .when(~amount.rlike(_AMOUNT), "deal_value")
        .when(
            day.isNotNull() & (~day.rlike(_DATE) | day.try_cast("date").isNull()),
            "close_date",
        )
    )
    typed_columns = {
        column.name: when(
            isnull("problem"), _unquote(column.name).try_cast(column.dataType)
        )
        for column in EXTRACT.schema
    }
    # Exploding a single-element array acts as an optimizer barrier. It stops predicate pushdown
    # from duplicating work and keeps each step's generated code small enough to compile on the JVM.
    return (
        lines.filter(~line.isin("", HEADER))
        .withColumn("_fields", explode(array(_split(line))))
        .select("*", inline(array(struct(*raw_fields))))
        .withColumn("problem", explode(array(rejection_reason)))
        .withColumns({**typed_columns, "line_text": when(isnotnull("problem"), line)})
        .select(*lines.columns, "problem", *EXTRACT.columns)
    )


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter(isnull("problem")).drop("problem", "line_text")


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their source, raw text and rejection reason."""
    return parsed.filter(isnotnull("problem")).drop(*EXTRACT.columns)


def read_extract_files(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read CSV records with a ``line_id`` that sorts by file, then by position in the file.

    By default each line is one record, so files are splittable and a misplaced quote corrupts only
    its own line. With ``multi_line``, quoted fields may contain line breaks, as in this library's
    exports; each file must then start with a header and is read by a single task.
    """
    line_id = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("row"),
    ).alias("line_id")
    reader = spark.read.option("recursiveFileLookup", True)
    if not multi_line:
        return reader.text(path).select(line_id, *line_columns())

    schema_ddl = ", ".join(
        f"{name} string" for name in (*EXTRACT.columns, "unreadable")
    )
    records = reader.csv(
        path, schema_ddl, columnNameOfCorruptRecord="unreadable", **CSV_OPTIONS
    )
    csv_line = concat_ws(",", *map(_quote, EXTRACT.columns))
    return records.select(line_id, *line_columns(coalesce("unreadable", csv_line)))


def line_columns(text: ColumnOrName = "value") -> list[Column]:
    """Build the ``file_name`` and ``line_text`` columns for rows read directly from a file."""
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return [file_name.alias("file_name"), as_column(text).alias("line_text")]


def _split(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Null if a quote or line break is misplaced."""
    is_plain = ~any_of(line.contains(char) for char in '"\r\n')
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"))
    return when(is_plain, split(line, ",")).when(line.rlike(_RECORD), fields)


def _quote(name: str) -> Column:
    quote = lit('"')
    return concat_ws("", quote, replace(name, quote, lit('""')), quote)


def _unquote(name: str) -> Column:
    """Unquote and unescape a CSV field, returning null if it is empty."""
    field = col(name)
    inner = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), inner)
        .otherwise(field)
    )
