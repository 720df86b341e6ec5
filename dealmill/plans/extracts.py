"""Conversion between denormalized extracts, which use names, and the star schema, which uses ids."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from dealmill.analytics.kpis import aggregate_wins
from dealmill.functions.periods import DEFAULT_AS_OF, Period, month_key, month_start
from dealmill.functions.stages import standard_stage
from dealmill.operators.inserts import append_rows, prepare_inserts
from dealmill.operators.joins import (
    join_nulls_equal,
    lookup_join,
    filter_by_batch_keys,
    with_dimension_names,
)
from dealmill.operators.rows import last_per_key, empty_dataframe, union_by_name
from dealmill.operators.skew import fits_broadcast, repartition_small_table
from dealmill.plans.merge import APPLIED
from dealmill.schema import (
    CLIENTS,
    DEALS,
    EXTRACT,
    EXTRACT_LINES,
    FLAT_DEALS,
    PROGRAMS,
    REPS,
    STAR,
    TOTAL,
    Table,
)
from dealmill.session import run_concurrently
from dealmill.sources.extracts import (
    bad_lines,
    filter_valid_records,
    parse_lines,
    read_extract_files,
)
from dealmill.sources.scratch import materialize
from dealmill.sources.store import Draft, Store, publish
from dealmill.sources.tables import (
    StarSchema,
    read_star,
    read_table,
    read_tables,
    read_stored_star,
)

# Each dimension's natural key, as a mapping from extract column to dimension column.
NATURAL_KEYS = {
    PROGRAMS: {"program": "program_name"},
    REPS: {"rep": "full_name"},
    CLIENTS: {name: name for name in ("client_name", "industry", "region", "state")},
}
DEAL_ATTRIBUTES = ("deal_value", "stage", "close_date")
QUARANTINE = "quarantine"
ACTIONS = "merge_actions"


class ControlTotalMismatch(RuntimeError):
    """Raised when the loaded deal count or total value differs from the expected control totals."""


def flatten(star: StarSchema) -> DataFrame:
    """Denormalize all deals into an extract, with nulls for an unmatched client, program or rep."""
    repartitioned = star._replace(deals=repartition_small_table(star.deals, "deal_id"))
    return with_dimension_names(repartitioned, profile=star.deals).select(
        *EXTRACT.columns
    )


def get_latest_records(records: DataFrame, order: str) -> DataFrame:
    """Return the latest record for each deal, with its stage standardized.

    A record without a client name has no client, so its other client columns are set to null.
    ``records`` should be materialized so that the result is cheap to read repeatedly.
    """
    valid_records = records.filter(isnotnull("deal_id")).select(order, *EXTRACT.columns)
    latest = _deduplicate_by_deal_id(valid_records, order)
    has_client = isnotnull("client_name")
    client_columns = {
        name: when(has_client, col(name)) for name in ("industry", "region", "state")
    }
    return latest.withColumns({**client_columns, "stage": standard_stage()}).drop(order)


def _deduplicate_by_deal_id(records: DataFrame, order: str) -> DataFrame:
    """Keep the last record per ``deal_id`` according to ``order``.

    When the duplicate ids fit in a broadcast, unique records have only their ids shuffled.
    """

    def materialize_latest(df: DataFrame) -> DataFrame:
        return materialize(last_per_key(df, ["deal_id"], [order]), "last-records")

    id_counts = records.groupBy("deal_id").count()
    duplicate_ids = materialize(
        id_counts.filter(col("count") > 1).drop("count"), "resent-deals"
    )
    if not fits_broadcast(duplicate_ids):
        return materialize_latest(records)
    if duplicate_ids.isEmpty():
        return records
    unique, duplicates = (
        records.join(duplicate_ids, "deal_id", how)
        for how in ("left_anti", "left_semi")
    )
    return union_by_name([unique, materialize_latest(duplicates)])


def normalize(
    records: DataFrame, draft: Draft, programs: DataFrame | None = None
) -> StarSchema:
    """Write ``get_latest_records`` output as a new star schema, preserving the ids in ``programs``."""
    initial_star = StarSchema(
        *[empty_dataframe(draft.spark, table.schema) for table in STAR]
    )
    if programs is not None:
        initial_star = initial_star._replace(programs=programs)
    for name in (APPLIED, *initial_star.by_name()):
        draft.drop(name)
    resolved = _resolve_dimension_ids(records, initial_star, draft)
    draft.replace(
        DEALS.name, union_by_name([initial_star.deals, resolved]).select(*DEALS.columns)
    )
    return read_stored_star(draft)


def upsert(records: DataFrame, star: StarSchema, draft: Draft) -> None:
    """Upsert ``get_latest_records`` output into ``star``, recording each action in ``merge_actions``.

    An existing deal keeps its creation date, its notes, and any foreign key whose natural key is
    unchanged. Tables missing from ``draft`` are first copied from ``star``. After that, only new
    and changed rows are written.
    """
    records = materialize(records, "records")
    affected = materialize(
        filter_by_batch_keys(star.deals, records, "deal_id"), "affected-deals"
    )
    existing = with_dimension_names(star._replace(deals=affected))
    joined = _resolve_dimension_ids(records, star, draft).join(
        existing.select("deal_id", struct("*").alias("old")), "deal_id", "left"
    )

    def is_unchanged(columns: Collection[str]) -> Column:
        return struct(*columns) == struct(*[f"old.{name}" for name in columns])

    action = (
        when(isnull("old"), "inserted")
        .when(is_unchanged(EXTRACT.columns), "unchanged")
        .otherwise("updated")
    )
    foreign_keys = [
        when(is_unchanged(natural_key), col(f"old.{table.key}"))
        .otherwise(col(table.key))
        .alias(table.key)
        for table, natural_key in NATURAL_KEYS.items()
    ]
    merged = joined.select(
        "deal_id",
        *foreign_keys,
        *DEAL_ATTRIBUTES,
        "old.created_at",
        "old.notes",
        action.alias("action"),
    )
    merged = materialize(merged, "merged-records")
    draft.replace(ACTIONS, merged.select("deal_id", "action"))
    if DEALS.name not in draft:
        draft.replace(DEALS.name, star.deals)
    changed = merged.filter(col("action") != "unchanged")
    draft.upsert(
        DEALS.name, changed.select(*DEALS.columns, lit(False).alias("deleted"))
    )


def _resolve_dimension_ids(
    records: DataFrame, star: StarSchema, draft: Draft
) -> DataFrame:
    """Insert a dimension row for each new natural key, then join the ids onto the records."""
    writes = []
    for table, natural_key in NATURAL_KEYS.items():
        existing = star.by_table()[table]
        incoming_keys = records.select(*natural_key).filter(_has_name(table)).distinct()
        existing_keys = _ids_by_natural_key(existing, table)
        new_keys = join_nulls_equal(
            incoming_keys, existing_keys, list(natural_key), "left_anti"
        )
        new_rows = new_keys.withColumnsRenamed(natural_key)
        if table.name in draft:
            rows = prepare_inserts(
                new_rows, table, new_rows.columns, taken=[existing, star.deals]
            )
        else:
            rows = append_rows(existing, new_rows, table, referrers=[star.deals])
        writes.append(partial(draft.append, table.name, rows))
    run_concurrently(draft.spark, writes)

    # Ids are narrower than natural keys, so run broadcast joins first, then join on the widest key.
    lookups = {
        table: _ids_by_natural_key(draft.read(table.name), table)
        for table in NATURAL_KEYS
    }
    resolved = records
    for table in sorted(
        lookups,
        key=lambda dim: (not fits_broadcast(lookups[dim]), -len(NATURAL_KEYS[dim])),
    ):
        natural_key = list(NATURAL_KEYS[table])
        resolved = lookup_join(
            resolved,
            lookups[table],
            natural_key,
            "left",
            nulls_equal=True,
            profile=records,
        )
    return resolved


def _ids_by_natural_key(dimension: DataFrame, table: Table) -> DataFrame:
    """Return the lowest id for each natural key, using the extract's column names."""
    natural_key = NATURAL_KEYS[table]
    return (
        dimension.groupBy(
            *[
                col(dim_col).alias(extract_col)
                for extract_col, dim_col in natural_key.items()
            ]
        )
        .agg(F.min(table.key).alias(table.key))
        .filter(_has_name(table))
    )


def _has_name(table: Table) -> Column:
    """Check that the name, the first natural key column, is not null.

    A null name means the record has no client, program or rep.
    """
    return isnotnull(next(iter(NATURAL_KEYS[table])))


def revenue_report(star: StarSchema, year: int) -> DataFrame:
    """Return the year's won revenue, wins and distinct clients by month, program and client region."""
    program_names = star.programs.select(
        "program_id", col("program_name").alias("program")
    )
    year_deals = star.deals.filter(Period.of(year).holds("close_date"))
    per_client = aggregate_wins(
        lookup_join(year_deals, program_names, "program_id", "left"),
        "client_id",
        "program",
        month_start("close_date").alias("month_year"),
    )
    return (
        per_client.join(star.clients.select("client_id", "region"), "client_id", "left")
        .groupBy("month_year", "program", "region")
        .agg(
            F.sum("revenue").cast(TOTAL).alias("revenue"),
            F.sum("deals").alias("deals"),
            count("client_id").alias("clients"),
        )
        .select(month_key("month_year").alias("month"), "*")
        .drop("month_year")
    )


def load_lines(lines: DataFrame, draft: Draft, any_id: bool = False) -> StarSchema:
    """Load raw extract lines into a new star schema, writing invalid lines to ``quarantine``."""
    parsed = materialize(parse_lines(lines, any_id), "parsed-lines")
    writes = [
        partial(
            normalize,
            get_latest_records(filter_valid_records(parsed), "line_id"),
            draft,
        ),
        partial(draft.replace, QUARANTINE, bad_lines(parsed)),
    ]
    return run_concurrently(draft.spark, writes)[0]


def load_export(
    spark: SparkSession, export_dir: str, output: str, expected: DataFrame | None = None
) -> StarSchema:
    """Load a directory of exported CSV files into a new star schema, allowing multiline records.

    If ``expected`` deals are given, the load commits only if its count and total value match theirs.
    """
    with Store(spark, output).commit() as draft:
        star = load_lines(
            read_extract_files(spark, export_dir, multi_line=True), draft, any_id=True
        )
        if expected is not None:
            loaded_totals, expected_totals = (
                tuple(deals.agg(count("*"), F.sum("deal_value")).first())
                for deals in (star.deals, expected)
            )
            if loaded_totals != expected_totals:
                raise ControlTotalMismatch(
                    f"deals and value loaded: {loaded_totals}, expected: {expected_totals}"
                )
    return star


def csv_to_report(
    lines: DataFrame, store: Store, year: int, any_id: bool = False
) -> DataFrame:
    """Load raw extract lines into a star schema and write its ``revenue_report`` in one commit."""
    with store.commit() as draft:
        star = load_lines(lines, draft, any_id)
        return draft.replace("revenue_report", revenue_report(star, year))


def _denormalize_deals(star: StarSchema) -> DataFrame:
    return with_dimension_names(star).select(
        *[table.key for table in STAR], *EXTRACT.columns[1:]
    )


def _reject_missing_deal_ids(flat_deals: DataFrame) -> DataFrame:
    return flat_deals.filter(isnull("deal_id")).withColumn("problem", lit("deal_id"))


def run_deals_csv_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export all deals as CSV files with names in place of ids, and read them back."""
    return publish(
        flatten(read_star(spark, source, verify=True)), output, EXTRACT.name, "csv"
    )


def run_deals_csv_read(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse raw extract lines into typed records, quarantining invalid lines with a reason."""
    lines = read_table(spark, source, EXTRACT_LINES, verify=True)
    with Store.at(spark, output, "extract").commit() as draft:
        parsed = draft.replace("parsed_lines", parse_lines(lines))
        draft.replace(QUARANTINE, bad_lines(parsed))
    return parsed.select("line_id", "problem", *EXTRACT.columns)


def run_extract_reload(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export all deals as CSV, rebuild the star schema from those files alone, and return its deals."""
    star = read_star(spark, source, verify=True)
    store = Store.at(spark, output, "reloaded")
    with store.commit() as draft:
        # Multiline CSV files are not splittable anyway, so gzip costs no read parallelism.
        draft.replace(EXTRACT.name, flatten(star), "csv", compression="gzip")
    (export_dir,) = store.folders(EXTRACT.name)
    return _denormalize_deals(
        load_export(spark, export_dir, store.root, expected=star.deals)
    )


def run_csv_to_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Load raw extract lines into a new star schema and report the year's revenue from it."""
    lines = repartition_small_table(
        read_table(spark, source, EXTRACT_LINES, verify=True), "line_id"
    )
    return csv_to_report(lines, Store.at(spark, output, "extract-report"), as_of.year)


def run_extract_normalize(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Normalize the flat extract into client, program, rep and deal tables linked by ids."""
    flat_deals, programs = read_tables(spark, source, FLAT_DEALS, PROGRAMS, verify=True)
    with Store.at(spark, output, "normalized").commit() as draft:
        draft.replace(QUARANTINE, _reject_missing_deal_ids(flat_deals))
        star = normalize(get_latest_records(flat_deals, "row_id"), draft, programs)
    return _denormalize_deals(star)


def run_extract_upsert(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert the flat extract into the stored star schema, seeding missing tables from the source."""
    flat_deals, *source_tables = read_tables(
        spark, source, FLAT_DEALS, *STAR, verify=True
    )
    store = Store.at(spark, output, "star")
    with store.commit() as draft:
        draft.replace(QUARANTINE, _reject_missing_deal_ids(flat_deals))
        tables = StarSchema(*source_tables).by_name()
        tables |= {name: store.read(name) for name in tables if name in store}
        upsert(
            get_latest_records(flat_deals, "row_id"),
            StarSchema(*tables.values()),
            draft,
        )
    star = read_stored_star(store)
    with_actions = star.deals.join(
        store.read(ACTIONS).select("deal_id", "action"), "deal_id", "left"
    )
    return with_dimension_names(
        star._replace(deals=with_actions), profile=star.deals
    ).select(
        "deal_id", coalesce("action", lit("kept")).alias("action"), *EXTRACT.columns[1:]
    )
