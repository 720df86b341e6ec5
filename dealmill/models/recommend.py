"""Next-program recommendations based on purchase co-occurrence."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    inline,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from dealmill.analytics.programs import count_program_co_occurrences
from dealmill.analytics.retention import filter_purchases
from dealmill.functions.periods import DEFAULT_AS_OF, Period
from dealmill.operators.joins import lookup_join
from dealmill.operators.skew import repartition_for_explode
from dealmill.schema import CLIENTS, DEALS, PROGRAMS
from dealmill.sources.scratch import materialize
from dealmill.sources.store import Store
from dealmill.sources.tables import read_tables

PRIOR_OWNERS = 10
SCORE_DECIMALS = 9


def build_purchase_histories(
    deals: DataFrame, clients: DataFrame, programs: DataFrame, year: int
) -> DataFrame:
    """Collect the programs each client bought before ``year`` (``past``) and in it (``later``).

    Only clients with a purchase before ``year`` are included. Both arrays are deduplicated by
    program, so their length is bounded by the catalogue size.
    """
    period = Period.of(year)
    purchases = filter_purchases(deals).filter(col("close_date") < period.end)
    is_past = col("close_date") < period.start
    past_entry = when(
        col("times") > 0, struct(col("program_id").alias("owned"), "times")
    )
    return (
        lookup_join(purchases, programs.select("program_id"), "program_id", "left_semi")
        .groupBy("client_id", "program_id")
        .agg(count_if(is_past).alias("times"), bool_or(~is_past).alias("in_year"))
        .groupBy("client_id")
        .agg(
            sort_array(collect_list(past_entry)).alias("past"),
            collect_list(when(col("in_year"), col("program_id"))).alias("later"),
        )
        .filter(size("past") > 0)
        .join(clients, "client_id", "left_semi")
    )


def compute_program_affinity(histories: DataFrame, programs: DataFrame) -> DataFrame:
    """Estimate the probability (``chance``) that an owner of ``owned`` also owns ``program_id``.

    Estimates for programs with few owners are smoothed towards overall popularity. The output size
    depends only on the catalogue size.
    """
    pair_counts = count_program_co_occurrences(
        histories.select(col("past.owned").alias("basket"))
    )
    catalogue = programs.agg(collect_list("program_id").alias("ids"))
    all_pairs = catalogue.withColumn("program_a", explode("ids")).select(
        "program_a", explode("ids").alias("program_b")
    )
    marginal_counts = {
        "all_owners": F.max("all_owners").over(Window.partitionBy()),
        "clients_a": F.max("clients_a").over(Window.partitionBy("program_a")),
        "clients_b": F.max("clients_b").over(Window.partitionBy("program_b")),
    }
    prior = PRIOR_OWNERS * try_divide("clients_b", "all_owners")
    return (
        all_pairs.join(pair_counts, ["program_a", "program_b"], "left")
        .fillna(0)
        .withColumns(marginal_counts)
        .select(
            col("program_a").alias("owned"),
            col("program_b").alias("program_id"),
            col("clients_b").alias("owners"),
            ((col("clients_both") + prior) / (col("clients_a") + PRIOR_OWNERS)).alias(
                "chance"
            ),
        )
    )


def rank_recommendations(histories: DataFrame, affinity: DataFrame) -> DataFrame:
    """Rank each client's unowned programs by score (``position``) and popularity (``by_owners``).

    The score is the affinity from ``compute_program_affinity``, averaged over the client's past
    purchases. Scoring and both rankings share a single shuffle of one row per client.
    """
    repartitioned = repartition_for_explode(histories, "client_id")
    score = F.round(
        F.sum(col("times") * col("chance")) / F.sum("times"), SCORE_DECIMALS
    )
    is_hit = bool_or(array_contains("later", col("program_id")))
    client_window = Window.partitionBy("client_id")
    ranks = {
        "position": row_number().over(
            client_window.orderBy(desc("score"), "program_id")
        ),
        "by_owners": row_number().over(
            client_window.orderBy(desc("owners"), "program_id")
        ),
    }
    return (
        lookup_join(
            repartitioned.select("*", inline("past")),
            affinity,
            "owned",
            spread_by="client_id",
        )
        .filter(~array_contains("past.owned", col("program_id")))
        .groupBy("client_id", "program_id", "owners")
        .agg(score.alias("score"), is_hit.alias("hit"))
        .withColumns(ranks)
    )


def next_program(
    deals: DataFrame,
    clients: DataFrame,
    programs: DataFrame,
    store: Store,
    year: int,
    n: int = 3,
) -> DataFrame:
    """Recommend the top ``n`` unowned programs to each client with a purchase before ``year``.

    ``hit`` indicates whether the client bought the program in ``year``. The ``quality`` table
    compares the hit count with a popularity baseline that recommends the most-owned programs.
    """
    histories = materialize(
        build_purchase_histories(deals, clients, programs, year), "histories"
    )
    is_recommended = col("position") <= n
    is_popular = col("by_owners") <= n
    with store.commit() as draft:
        affinity = draft.replace(
            "affinity", compute_program_affinity(histories, programs)
        )
        candidates = rank_recommendations(histories, affinity).filter(
            is_recommended | is_popular
        )
        candidates = materialize(candidates, "offers")
        tables = {
            "recommendations": candidates.filter(is_recommended).select(
                "client_id", "position", "program_id", "score", "hit"
            ),
            "quality": candidates.filter("hit").agg(
                count_if(is_recommended).alias("hits"),
                count_if(is_popular).alias("baseline_hits"),
            ),
        }
        return draft.replace_all(tables)["recommendations"]


def run_next_program(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Recommend three programs to each client for the reporting year."""
    tables = read_tables(spark, source, DEALS, CLIENTS, PROGRAMS, verify=True)
    return next_program(*tables, Store.at(spark, output, "next-program"), as_of.year)
