"""Win probability for each open stage, estimated from observed stage transitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    count_if,
    lit,
    transform,
    when,
    zip_with,
)

from dealmill.analytics.history import with_previous_version
from dealmill.functions.stages import LOST, OPEN_STAGES, WON
from dealmill.operators.changes import EDIT_ORDER, is_live
from dealmill.schema import CHANGES
from dealmill.sources.tables import read_table

DESTINATION_STAGES = (*OPEN_STAGES, WON, LOST)


def compute_stage_win_probabilities(changes: DataFrame) -> DataFrame:
    """Compute the probability that a deal is eventually won, per program and open stage.

    The observed transitions form a Markov chain. Open stages are eliminated one at a time by
    redistributing each stage's inflow over its outgoing transitions. This solves the chain exactly,
    including cycles, using five small rows per program.
    """
    valid_changes = changes.filter(is_live() & col("stage").isin(*DESTINATION_STAGES))
    versions = valid_changes.select("deal_id", *EDIT_ORDER, "stage", "program_id")
    from_stage = col("before.stage")
    counts = [
        count_if(col("destination") == name).cast("double")
        for name in DESTINATION_STAGES
    ]
    transitions = (
        with_previous_version(versions, "stage", "program_id")
        .rows.filter(from_stage.isin(*OPEN_STAGES) & (from_stage != col("stage")))
        .select("before.program_id", from_stage, col("stage").alias("destination"))
        .groupBy("program_id", "stage")
        .agg(count("*").alias("moves"), array(*counts).alias("flows"))
    )
    for stage in OPEN_STAGES:
        outflows = F.max(
            when(col("stage") == stage, _zero_stage_flow(col("flows"), stage))
        )
        transitions = transitions.withColumn(
            "onward", outflows.over(Window.partitionBy("program_id"))
        )
        transitions = transitions.withColumn(
            "flows", _eliminate_stage(col("flows"), stage, col("onward"))
        )
    win_probability = col("flows")[DESTINATION_STAGES.index(WON)] / _sum_flows(
        col("flows")
    )
    return transitions.select(
        "program_id", "stage", "moves", win_probability.alias("win_chance")
    )


def _eliminate_stage(flows: Column, stage: str, outflows: Column) -> Column:
    """Redistribute a stage's inflow in proportion to ``outflows``, or to ``LOST`` if it has none."""
    all_lost = lit([float(name == LOST) for name in DESTINATION_STAGES])
    weights = when(
        _sum_flows(outflows) > 0,
        transform(outflows, lambda flow: flow / _sum_flows(outflows)),
    )
    inflow = flows[DESTINATION_STAGES.index(stage)]
    return zip_with(
        _zero_stage_flow(flows, stage),
        weights.otherwise(all_lost),
        lambda flow, weight: flow + inflow * weight,
    )


def _zero_stage_flow(flows: Column, stage: str) -> Column:
    stage_index = DESTINATION_STAGES.index(stage)
    return transform(
        flows, lambda flow, index: when(index == stage_index, 0.0).otherwise(flow)
    )


def _sum_flows(flows: Column) -> Column:
    return aggregate(flows, lit(0.0), lambda acc, flow: acc + flow)


def run_stage_win_chances(spark: SparkSession, source: str) -> DataFrame:
    """Compute the probability of an eventual win from each open stage."""
    return compute_stage_win_probabilities(read_table(spark, source, CHANGES))
