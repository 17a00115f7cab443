"""Tests for Markov removal effects against a reference that re-solves the chain for each removed campaign."""

from collections import Counter, defaultdict
from datetime import datetime
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.building import ago, make_event, create_events_df, make_registration
from tests.comparing import query, rows
from trailtally.operators.attribution import campaign_transitions, markov_attribution
from trailtally.operators.markov import compute_removal_effects
from trailtally.plans import acquisition
from trailtally.plans.locations import load_events
from trailtally.plans.sql import load_statement

START, REGISTERED, LOST = range(3)


def compute_expected_removal_effects(data_dir):
    columns = ("ecid", "event_ts", "event_type", "event_name", "utm_campaign")
    registered_at = {}
    touchpoints_by_ecid = defaultdict(set)
    for ecid, event_ts, event_type, event_name, campaign in rows(
        query(data_dir, load_statement("event_rows")), *columns
    ):
        if ecid is None or event_ts is None:
            continue
        if (event_type, event_name) == ("web.formFilledOut", "user_registration"):
            registered_at[ecid] = min(event_ts, registered_at.get(ecid, event_ts))
        if event_type == "web.pageView" and campaign is not None:
            touchpoints_by_ecid[ecid].add((event_ts, campaign))
    transition_counts = Counter()
    for ecid, touchpoints in touchpoints_by_ecid.items():
        path = [
            campaign
            for event_ts, campaign in sorted(touchpoints)
            if event_ts <= registered_at.get(ecid, datetime.max)
        ]
        if path:
            transition_counts.update(
                pairwise([START, *path, REGISTERED if ecid in registered_at else LOST])
            )

    campaigns = sorted({source for source, _ in transition_counts} - {START})
    states = [START, REGISTERED, LOST, *campaigns]
    count_matrix = np.array(
        [[transition_counts[source, target] for target in states] for source in states]
    )
    transition_matrix = count_matrix / count_matrix.sum(axis=1, keepdims=True).clip(
        min=1
    )

    def solve_conversion_probability(removed_state=None):
        state_mask = np.array([state != removed_state for state in states])
        return np.linalg.solve(
            np.eye(len(states)) - transition_matrix * state_mask,
            np.eye(len(states))[REGISTERED],
        )[START]

    return {
        campaign: pytest.approx(
            (solve_conversion_probability(), solve_conversion_probability(campaign)),
            abs=1e-10,
        )
        for campaign in campaigns
    }


def collect_effects_by_state(effects_df):
    return {
        state: (baseline_prob, prob_after_removal)
        for state, baseline_prob, prob_after_removal in rows(effects_df)
    }


def test_attribution_matches_reference_on_shop_data(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    assert collect_effects_by_state(
        acquisition.markov_attribution(spark, data_dir)
    ) == compute_expected_removal_effects(data_dir)


def create_transitions_df(spark, transitions):
    return spark.createDataFrame(
        pa.table(list(zip(*transitions)), ["source", "target", "converts", "steps"])
    )


@pytest.mark.parametrize("states_per_task", [1, 100])
def test_removal_effects_are_independent_of_state_partitioning(
    spark, awkward_dir, states_per_task
):
    transitions_df = campaign_transitions(load_events(spark, awkward_dir))
    assert collect_effects_by_state(
        compute_removal_effects(transitions_df, states_per_task)
    ) == compute_expected_removal_effects(awkward_dir)


@pytest.mark.parametrize("loops", [1_000, 100_000])
def test_removal_effects_stay_accurate_with_high_probability_cycles(spark, loops):
    transitions = [
        (None, "a", False, 1),
        ("a", "b", False, loops),
        ("b", "a", False, loops - 1),
        ("b", None, True, 1),
    ]
    transitions += [
        (None, "c", False, 1),
        ("c", "c", False, 10**12),
        ("c", None, False, 1),
    ]
    expected = {"a": (0.5, 0), "b": (0.5, 0), "c": (0.5, 0.5)}
    actual = collect_effects_by_state(
        compute_removal_effects(create_transitions_df(spark, transitions))
    )
    assert actual == {
        state: pytest.approx(probabilities, abs=1e-10)
        for state, probabilities in expected.items()
    }


def test_removal_effects_match_dense_solution_for_3000_campaigns(spark):
    rng = np.random.default_rng(0)
    num_campaigns = 3_000
    transition_counts = Counter()
    paths = [
        [first, *rng.zipf(1.3, rng.integers(4)) % num_campaigns]
        for first in np.arange(3 * num_campaigns) % num_campaigns
    ]
    for path in [*paths, range(500, 560)]:
        transition_counts.update(
            (*transition, False) for transition in pairwise([None, *map(str, path)])
        )
        transition_counts[str(path[-1]), None, bool(rng.random() < 0.3)] += 1

    count_matrix = np.zeros((num_campaigns + 1,) * 2)
    conversion_counts = np.zeros(num_campaigns + 1)
    outgoing_counts = np.zeros(num_campaigns + 1)
    for (source, target, converts), count in transition_counts.items():
        outgoing_counts[int(source or -1)] += count
        conversion_counts[int(source or -1)] += count * converts
        if target:
            count_matrix[int(source or -1), int(target)] = count
    fundamental_matrix = np.linalg.inv(
        np.eye(num_campaigns + 1) - count_matrix / outgoing_counts[:, None]
    )
    conversion_probs = fundamental_matrix @ (conversion_counts / outgoing_counts)
    probs_after_removal = (
        conversion_probs[-1]
        - fundamental_matrix[-1] / fundamental_matrix.diagonal() * conversion_probs
    )

    actual = collect_effects_by_state(
        compute_removal_effects(
            create_transitions_df(
                spark,
                [
                    (*transition, count)
                    for transition, count in transition_counts.items()
                ],
            )
        )
    )
    assert actual == {
        str(state): pytest.approx(
            (conversion_probs[-1], probs_after_removal[state]), abs=1e-10
        )
        for state in range(num_campaigns)
    }


def test_attribution_excludes_touchpoints_after_registration(spark):
    events_df = create_events_df(
        spark,
        make_event("won", ago(days=2), campaign="start"),
        make_registration("won", ago(days=2)),
        make_event("won", ago(days=1), campaign="afterwards"),
        make_event("lost", campaign=""),
    )
    assert collect_effects_by_state(markov_attribution(events_df)) == {
        "start": (0.5, 0),
        "": (0.5, 0.5),
    }


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert rows(acquisition.markov_attribution(spark, empty_dir)) == []
