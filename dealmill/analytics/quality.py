"""Data quality: rule validation, stage normalisation, and duplicate and outlier detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from dealmill.functions.stages import STANDARD_STAGES, standard_stage
from dealmill.operators.joins import lookup_join
from dealmill.operators.quantiles import banded_quantiles
from dealmill.operators.rows import union_by_name
from dealmill.operators.rules import (
    Check,
    build_foreign_key_checks,
    build_row_checks,
    violations,
)
from dealmill.schema import DEALS, EXTRACT, FLAT_DEALS, PROGRAMS
from dealmill.sources.scratch import materialize
from dealmill.sources.store import publish
from dealmill.sources.tables import StarSchema, read_star, read_table, read_tables

DEDUP_KEY_COLUMNS = (
    "client_id",
    "program_id",
    "rep_id",
    "deal_value",
    "close_date",
    "created_at",
)
VALUE_BUCKET_DOLLARS = 1_000


def validate_tables(star: StarSchema) -> DataFrame:
    """Return one row per required-value, max-length, unique-key or foreign-key violation."""
    violation_dfs = []
    for table, df in star.by_table().items():
        id_columns = [
            lit(table.name).alias("table_name"),
            col(table.key).alias("row_key"),
        ]
        flagged_df, foreign_key_checks = (
            build_foreign_key_checks(star) if table is DEALS else (df, [])
        )
        violation_dfs.append(
            violations(
                flagged_df, build_row_checks(table) + foreign_key_checks, *id_columns
            )
        )

        key_counts = df.filter(isnotnull(table.key)).groupBy(table.key).count()
        duplicate_key_check = Check(table.key, "duplicate_key", col("count") > 1)
        violation_dfs.append(violations(key_counts, [duplicate_key_check], *id_columns))
    return union_by_name(violation_dfs)


def validate_extract(extract: DataFrame, programs: DataFrame) -> DataFrame:
    """Validate a flat extract before loading, returning one row per violation.

    When rows share a ``deal_id``, the last one takes precedence. Each earlier row is flagged as
    ``repeated`` if its content matches the last row and ``conflicting`` otherwise.
    """
    content = struct(*EXTRACT.columns[1:])
    duplicate_deals = (
        extract.filter(isnotnull("deal_id"))
        .groupBy("deal_id")
        .agg(
            count("*").alias("sent"),
            F.max("row_id").alias("last_row"),
            max_by(content, "row_id").alias("last_content"),
        )
        .filter(col("sent") > 1)
    )
    program_lookup = programs.select(
        col("program_name").alias("program"), lit(True).alias("listed")
    )
    flagged_df = lookup_join(
        extract, program_lookup.distinct(), "program", "left", spread_by="row_id"
    )
    flagged_df = lookup_join(
        flagged_df,
        duplicate_deals,
        "deal_id",
        "left",
        spread_by="row_id",
        profile=extract,
    )

    is_superseded = isnotnull("last_row") & (col("row_id") < col("last_row"))
    matches_latest = content.eqNullSafe(col("last_content"))
    checks = [
        *build_row_checks(FLAT_DEALS),
        Check("program", "unknown", isnotnull("program") & isnull("listed")),
        Check("deal_id", "repeated", is_superseded & matches_latest),
        Check("deal_id", "conflicting", is_superseded & ~matches_latest),
    ]
    return violations(flagged_df, checks, "row_id", "deal_id")


def clean_stages(deals: DataFrame) -> DataFrame:
    """Normalise ``stage`` to its standard spelling where one exists."""
    return deals.withColumn("stage", standard_stage())


def summarize_stage_variants(deals: DataFrame) -> DataFrame:
    """Return the cleaned stage, status, deal count and total value for each raw stage."""
    status = (
        when(col("raw_stage").isin(*STANDARD_STAGES), "standard")
        .when(col("clean_stage").isin(*STANDARD_STAGES), "respelled")
        .otherwise("unknown")
    )
    return (
        deals.groupBy(col("stage").alias("raw_stage"))
        .agg(count("*").alias("deals"), F.sum("deal_value").alias("total_value"))
        .withColumn("clean_stage", standard_stage("raw_stage"))
        .select(
            "raw_stage", "clean_stage", status.alias("status"), "deals", "total_value"
        )
    )


def find_duplicate_deals(deals: DataFrame) -> DataFrame:
    """Return deals that duplicate a deal with a lower id, ignoring stage and notes.

    Each duplicate is matched only to its group's lowest id, so cost is linear in group size.
    """
    deals_with_client = deals.filter(isnotnull("client_id"))
    duplicate_groups = (
        deals_with_client.groupBy(*DEDUP_KEY_COLUMNS)
        .agg(F.min("deal_id").alias("original_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return (
        lookup_join(
            deals_with_client,
            materialize(duplicate_groups, "copy-sets"),
            DEDUP_KEY_COLUMNS,
            nulls_equal=True,
        )
        .filter(col("deal_id") != col("original_id"))
        .select("deal_id", "original_id", "copies", "client_id", "deal_value", "stage")
    )


def find_deal_value_outliers(deals: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return deals valued over ``iqr_multiplier`` IQRs outside their program's exact quartiles."""
    deal_values = deals.select("deal_id", "program_id", "deal_value").filter(
        isnotnull("program_id") & isnotnull("deal_value")
    )
    quartiles = banded_quantiles(
        deal_values,
        "program_id",
        "deal_value",
        {"q1": 25, "q3": 75},
        VALUE_BUCKET_DOLLARS,
    )
    value = col("deal_value")
    margin = (col("q3") - col("q1")) * iqr_multiplier
    outlier_side = when(value < col("q1") - margin, "low").when(
        value > col("q3") + margin, "high"
    )
    return (
        lookup_join(deal_values, materialize(quartiles, "quartiles"), "program_id")
        .select(
            "deal_id",
            "program_id",
            "deal_value",
            "q1",
            "q3",
            outlier_side.alias("side"),
        )
        .filter(isnotnull("side"))
    )


def run_validate_tables(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate the tables' column types, then write all rule violations."""
    return publish(
        validate_tables(read_star(spark, source, verify=True)), output, "violations"
    )


def run_validate_extract(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate the flat extract and write all violations."""
    violations_df = validate_extract(
        *read_tables(spark, source, FLAT_DEALS, PROGRAMS, verify=True)
    )
    return publish(violations_df, output, "extract_violations")


def run_stage_cleanup(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write deals with cleaned stages and return a summary of the raw stage values."""
    deals = read_table(spark, source, DEALS, verify=True)
    publish(clean_stages(deals), output, DEALS.name)
    return summarize_stage_variants(deals)


def run_duplicate_deals(spark: SparkSession, source: str) -> DataFrame:
    """Return duplicate deals."""
    return find_duplicate_deals(read_table(spark, source, DEALS))


def run_deal_value_outliers(
    spark: SparkSession, source: str, spreads: int = 3
) -> DataFrame:
    """Return deal value outliers per program, using ``spreads`` as the IQR multiplier."""
    return find_deal_value_outliers(read_table(spark, source, DEALS), spreads)
