"""Rep win rates adjusted for client difficulty.

Ridge regression estimates each rep's and each client's effect on the win probability. Expressing
the client effects in terms of the rep effects leaves one sparse linear system over the reps, which
is solved by the conjugate gradient method. All vectors are DataFrames: each iteration is one Spark
job that returns only a few inner products to the driver. The rep-client edges are partitioned once
by each join key and cached for all iterations.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, lit, sqrt

from dealmill.functions.stages import is_closed, is_won
from dealmill.operators.joins import lookup_join, repeated_lookup
from dealmill.schema import DEALS
from dealmill.sources.scratch import materialize
from dealmill.sources.tables import read_table

MAX_STEPS = 500

Transform = Callable[[DataFrame], DataFrame]


def rep_adjusted_win_rate(
    deals: DataFrame, penalty: float = 20.0, tolerance: float = 1e-9
) -> DataFrame:
    """Return each rep's closed deal count, raw win rate and adjusted rate (overall + rep effect).

    ``penalty`` is the L2 regularization strength: for a rep with that many deals, the observed
    effect shrinks by about half. ``tolerance`` is the RMS residual at which the solver stops.
    """
    pair_counts = materialize(
        deals.filter(is_closed() & isnotnull("rep_id") & isnotnull("client_id"))
        .groupBy("rep_id", "client_id")
        .agg(count("*").alias("closed"), count_if(is_won()).alias("won")),
        "rep-clients",
    )
    overall_rate = pair_counts.agg(F.sum("won") / F.sum("closed")).first()[0] or 0.0
    excess_wins = col("won") - overall_rate * col("closed")

    clients = pair_counts.groupBy("client_id").agg(
        (F.sum("closed") + penalty).alias("client_weight"),
        F.sum(excess_wins).alias("client_surplus"),
    )
    client_share = col("closed") / col("client_weight")
    edges = lookup_join(pair_counts, clients, "client_id", spread_by="rep_id").select(
        *pair_counts.columns,
        (col("closed") / sqrt("client_weight")).alias("link"),
        (excess_wins - client_share * col("client_surplus")).alias("unexplained"),
    )
    edges = materialize(edges, "links")

    weight = F.sum("closed") + penalty
    reps = edges.groupBy("rep_id").agg(
        F.sum("closed").alias("closed"),
        (F.sum("won") / F.sum("closed")).alias("raw_rate"),
        weight.alias("weight"),
        (weight - F.sum(col("link") * col("link"))).alias("diagonal"),
        F.sum("unexplained").alias("residual"),
        lit(0.0).alias("effect"),
    )
    with (
        repeated_lookup(edges, "rep_id", spread_by="client_id") as from_reps,
        repeated_lookup(edges, "client_id", spread_by="rep_id") as from_clients,
    ):
        matvec = partial(
            _with_matvec_product, from_reps=from_reps, from_clients=from_clients
        )
        solution = (
            reps
            if edges.isEmpty()
            else _solve_conjugate_gradient(reps, matvec, tolerance)
        )
    return solution.select(
        "rep_id",
        "closed",
        "raw_rate",
        (col("effect") + overall_rate).alias("adjusted_rate"),
    )


def _solve_conjugate_gradient(
    reps: DataFrame, matvec: Transform, tolerance: float
) -> DataFrame:
    """Solve for ``effect`` by conjugate gradient, with ``diagonal`` as a Jacobi preconditioner.

    The next squared residual norm is derived from the current inner products, saving a second pass.
    """
    residual = col("residual")
    direction = col("direction")
    matvec_product = col("image")
    diagonal = col("diagonal")
    inner_products = [
        avg(residual * residual / diagonal).alias("size"),
        avg(direction * matvec_product).alias("curvature"),
        avg(residual * matvec_product / diagonal).alias("overlap"),
        avg(matvec_product * matvec_product / diagonal).alias("image_size"),
    ]
    state = reps.withColumn("direction", residual / diagonal)
    for _ in range(MAX_STEPS):
        observation = Observation()
        state = materialize(
            matvec(state).observe(observation, *inner_products), "solver"
        )
        metrics = observation.get
        if metrics["size"] <= tolerance**2:
            return state
        alpha = metrics["size"] / metrics["curvature"]
        next_norm_sq = (
            metrics["size"]
            - 2 * alpha * metrics["overlap"]
            + alpha**2 * metrics["image_size"]
        )
        beta = max(next_norm_sq, 0) / metrics["size"]
        state = state.withColumns(
            {
                "effect": col("effect") + alpha * direction,
                "residual": residual - alpha * matvec_product,
            }
        ).withColumn("direction", residual / diagonal + beta * direction)
    raise ArithmeticError(f"the rep effects did not converge in {MAX_STEPS} steps")


def _with_matvec_product(
    state: DataFrame, from_reps: Transform, from_clients: Transform
) -> DataFrame:
    """Multiply ``direction`` by the system matrix, aggregating edges by client and then by rep."""
    client_sums = (
        from_reps(state.select("rep_id", "direction"))
        .groupBy("client_id")
        .agg(F.sum(col("link") * col("direction")).alias("pull"))
    )
    rep_sums = (
        from_clients(client_sums)
        .groupBy("rep_id")
        .agg(F.sum(col("link") * col("pull")).alias("echo"))
    )
    matvec_product = col("weight") * col("direction") - col("echo")
    return (
        state.join(rep_sums, "rep_id").withColumn("image", matvec_product).drop("echo")
    )


def run_rep_adjusted_win_rate(spark: SparkSession, source: str) -> DataFrame:
    """Compute rep win rates adjusted for client difficulty and small sample sizes."""
    return rep_adjusted_win_rate(read_table(spark, source, DEALS))
