"""Check the iterative and elimination solvers against dense NumPy reference solutions."""

from collections import Counter
from datetime import datetime
from itertools import pairwise

import numpy as np
import pytest

from dealmill.functions.stages import LOST, OPEN_STAGES, WON
from dealmill.models.rep_effects import run_rep_adjusted_win_rate
from dealmill.models.win_chances import (
    DESTINATION_STAGES,
    run_stage_win_chances,
    compute_stage_win_probabilities,
)
from dealmill.schema import CHANGES, DEALS
from tests.helpers import assert_same_rows, read_rows, make_table_df

SESSION_DATASET_FIXTURES = [
    ("spark", "small_book"),
    ("strained", "awkward_book"),
    ("spark", "empty_book"),
]


@pytest.fixture(
    params=SESSION_DATASET_FIXTURES, ids=lambda fixture_names: fixture_names[1]
)
def setup(request):
    return [request.getfixturevalue(name) for name in request.param]


def test_win_probabilities_match_markov_chain_limit(setup):
    session, source_dir = setup
    changes_by_key = {
        (row["deal_id"], row["changed_at"], row["change_id"]): row
        for row in read_rows(source_dir, CHANGES)
        if row["op"] != "delete" and row["stage"] in DESTINATION_STAGES
    }
    transitions = Counter(
        (prev["program_id"], prev["stage"], curr["stage"])
        for prev, curr in pairwise(
            changes_by_key[key] for key in sorted(changes_by_key)
        )
        if prev["deal_id"] == curr["deal_id"]
        and prev["stage"] != curr["stage"]
        and prev["stage"] in OPEN_STAGES
    )
    expected = []
    for program_id in {transition[0] for transition in transitions}:
        counts = np.array(
            [
                [transitions[program_id, src, dst] for dst in DESTINATION_STAGES]
                for src in DESTINATION_STAGES
            ]
        )
        weights = counts + np.diag(counts.sum(axis=1) == 0)
        limit_matrix = np.linalg.matrix_power(
            weights / weights.sum(axis=1, keepdims=True), 4_096
        )
        expected += [
            (
                program_id,
                stage,
                int(outgoing_count),
                float(probabilities[DESTINATION_STAGES.index(WON)]),
            )
            for stage, outgoing_count, probabilities in zip(
                DESTINATION_STAGES, counts.sum(axis=1), limit_matrix
            )
            if outgoing_count
        ]
    assert_same_rows(run_stage_win_chances(session, source_dir), expected)


def test_cycle_without_exit_has_zero_win_probability(spark):
    stage_sequences = [
        ["Lead", "Qualified", "Lead"],
        ["Proposal", "Lead"],
        ["Proposal", WON],
    ]
    changes = [
        {
            "change_id": change_id,
            "deal_id": deal_id,
            "op": "update",
            "changed_at": datetime(2025, 1, 1),
            "stage": stage,
        }
        for deal_id, stages in enumerate(stage_sequences)
        for change_id, stage in enumerate(stages, start=10 * deal_id)
    ]
    result_df = compute_stage_win_probabilities(
        make_table_df(spark, CHANGES, changes)
    ).select("stage", "win_chance")
    assert_same_rows(result_df, [("Lead", 0.0), ("Qualified", 0.0), ("Proposal", 0.5)])


def test_rep_effects_match_ridge_regression(setup):
    session, source_dir = setup
    deals = [
        row
        for row in read_rows(source_dir, DEALS)
        if row["stage"] in (WON, LOST) and None not in (row["rep_id"], row["client_id"])
    ]
    expected = []
    if deals:
        features = sorted(
            {(key, deal[key]) for deal in deals for key in ("rep_id", "client_id")}
        )
        design = np.array(
            [[deal[key] == value for key, value in features] for deal in deals], float
        )
        won = np.array([deal["stage"] == WON for deal in deals], float)
        normal_matrix = design.T @ design + 20 * np.eye(len(features))
        coefficients = np.linalg.solve(normal_matrix, design.T @ (won - won.mean()))
        expected = [
            (
                value,
                int(indicator.sum()),
                float(indicator @ won / indicator.sum()),
                float(won.mean() + effect),
            )
            for (key, value), indicator, effect in zip(features, design.T, coefficients)
            if key == "rep_id"
        ]
    assert_same_rows(run_rep_adjusted_win_rate(session, source_dir), expected)
