"""Test the graph operators and person jobs against pure-Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow as pa
import pytest

from tests.building import (
    make_event,
    create_events_df,
    make_profile,
    create_profiles_df,
)
from tests.comparing import sort_nulls_first, query, rows, sorted_rows
from trailtally.incremental.profiles import Persons
from trailtally.operators import persons
from trailtally.operators.graph import (
    BLOCK_SETTING,
    connected_components,
    find_nearest_sources,
)
from trailtally.plans import identity
from trailtally.plans.sql import load_statement


@pytest.fixture(params=["shop in many blocks", "awkward", "empty"])
def data_dir(request, spark, data_root, awkward_dir, empty_dir):
    spark.conf.set(BLOCK_SETTING, "500")
    yield {"awkward": awkward_dir, "empty": empty_dir}.get(
        request.param, f"{data_root}/sf0.01"
    )
    spark.conf.unset(BLOCK_SETTING)


def search(groups, labels):
    """Propagate the minimum ``(hops, source)`` label through groups of nodes until convergence."""
    labels, changed = dict(labels), True
    while changed:
        changed = False
        for group in groups:
            candidates = [
                (labels[node][0] + 1, labels[node][1])
                for node in group
                if node in labels
            ]
            for node in group:
                if candidates and (
                    node not in labels or min(candidates) < labels[node]
                ):
                    labels[node], changed = min(candidates), True
    return labels


def reference_components(groups):
    """Map each node to the smallest node in its connected component."""
    components = {}
    for group in groups:
        merged = set(group).union(*(components.get(node, ()) for node in group))
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def read_profile_identities(data_dir, table="profile_snapshot_export"):
    def extract_identities(identity_map):
        return {
            (namespace, entry["id"])
            for namespace, entries in identity_map
            for entry in entries or ()
            if entry and entry["id"]
        }

    profile_rows = rows(query(data_dir, f"SELECT profile_id, identityMap FROM {table}"))
    return [
        (profile_id, extract_identities(identity_map or ()))
        for profile_id, identity_map in profile_rows
    ]


def read_identity_groups(data_dir, table="profile_snapshot_export"):
    return [
        {":".join(pair) for pair in group}
        for _, group in read_profile_identities(data_dir, table)
    ]


def make_edge_case_graph():
    """Return edges forming a sorted chain, a star, a random subgraph and isolated nodes."""
    rng = random.Random(5)
    return [
        *pairwise(f"chain{i:03d}" for i in range(90)),
        *(("hub", f"leaf{i}") for i in range(150)),
        *((f"n{rng.randrange(200)}", f"n{rng.randrange(200)}") for _ in range(110)),
        ("alone", "alone"),
        ("nul\0a", "nul\0a"),
        ("nul\0b", "\U0001f600"),
    ]


@pytest.mark.parametrize("block_rows", [40, 10_000])
def test_connected_components_are_independent_of_block_size(spark, block_rows):
    edges = make_edge_case_graph()
    component_ids = reference_components(edges)
    sizes = Counter(component_ids.values())
    result_df = connected_components(
        spark.createDataFrame(pa.table(list(zip(*edges)), ["a", "b"])), block_rows
    )
    assert sorted_rows(result_df) == sorted(
        (node, component_id, sizes[component_id])
        for node, component_id in component_ids.items()
    )


@pytest.mark.parametrize("block_rows", [200, 10_000])
def test_nearest_sources_are_independent_of_block_size(spark, block_rows):
    groups = [
        *map(set, make_edge_case_graph()),
        {"leaf1", "tail1"},
        {"tail1", "tail2", "tail3"},
    ]
    seeds = {
        "chain000": (1, "b"),
        "chain088": (1, "a"),
        "leaf7": (3, "a"),
        "tail3": (1, "c"),
        "n1": (1, "d"),
        "n2": (1, ""),
    }
    members = [
        {"group": group_id, "node": node}
        for group_id, group in enumerate(groups)
        for node in group
    ]
    seed_rows = [
        {"node": node, "hops": hops, "source": source}
        for node, (hops, source) in seeds.items()
    ]
    result_df = find_nearest_sources(
        spark.createDataFrame(pa.Table.from_pylist(members)),
        spark.createDataFrame(
            pa.Table.from_pylist(seed_rows), "node string, hops int, source string"
        ),
        block_rows,
    )
    assert sorted_rows(result_df) == sorted(
        (node, *label) for node, label in search(groups, seeds).items()
    )


def test_identity_graph_components(spark, data_dir):
    component_ids = reference_components(read_identity_groups(data_dir))
    sizes = Counter(component_ids.values())
    expected = sorted(
        (node, component_id, sizes[component_id])
        for node, component_id in component_ids.items()
    )
    assert sorted_rows(identity.identity_graph_components(spark, data_dir)) == expected


def test_identity_graph_resolution(spark, data_dir):
    groups = [group for _, group in read_profile_identities(data_dir)]
    nodes = set().union(*groups)
    labels = search(
        groups, {node: (0, node[1]) for node in nodes if node[0] == "CRMID"}
    )
    expected = [
        (node[1], *labels.get(node, (None, None))[::-1])
        for node in nodes
        if node[0] == "ECID"
    ]
    assert sorted_rows(
        identity.identity_graph_resolution(spark, data_dir)
    ) == sort_nulls_first(expected)


def test_identity_graph_update_matches_full_rebuild_and_is_idempotent(
    spark, data_dir, tmp_path
):
    old_ids = reference_components(read_identity_groups(data_dir))
    new_ids = reference_components(
        read_identity_groups(data_dir)
        + read_identity_groups(data_dir, "profile_incoming")
    )
    changes = [
        (node, old_ids.get(node), component_id)
        for node, component_id in new_ids.items()
        if old_ids.get(node) != component_id
    ]
    assert sorted_rows(
        identity.identity_graph_update(spark, data_dir, str(tmp_path))
    ) == sort_nulls_first(changes)
    assert rows(identity.identity_graph_update(spark, data_dir, str(tmp_path))) == []
    assert sorted_rows(
        Persons(spark, f"{tmp_path}/identity_graph_update").read()
    ) == sorted(new_ids.items())


def test_person_activity(spark, data_dir):
    profiles = read_profile_identities(data_dir)
    profile_counts = Counter(
        node
        for _, node in {
            (profile_id, node) for profile_id, group in profiles for node in group
        }
    )
    component_ids = reference_components(
        [
            {node for node in group if profile_counts[node] <= 10}
            for _, group in profiles
        ]
    )
    visitors_by_month = defaultdict(set)
    for ecid, event_ts in rows(
        query(data_dir, load_statement("event_rows")), "ecid", "event_ts"
    ):
        if ecid is not None and event_ts is not None:
            visitors_by_month[event_ts.date().replace(day=1)].add(("ECID", ecid))
    expected = [
        (month, len(nodes), len({component_ids.get(node, node) for node in nodes}))
        for month, nodes in visitors_by_month.items()
    ]
    assert sorted_rows(identity.person_activity(spark, data_dir)) == sorted(expected)


@pytest.mark.parametrize(("sharing", "people"), [(10, 1), (11, 11)])
def test_email_shared_by_more_than_ten_profiles_does_not_link_them(
    spark, sharing, people
):
    profiles_df = create_profiles_df(
        spark, *(make_profile(i, ECID=f"v{i}", Email="shared") for i in range(sharing))
    )
    events_df = create_events_df(spark, *(make_event(f"v{i}") for i in range(sharing)))
    assert rows(
        persons.person_activity(events_df, profiles_df), "visitors", "persons"
    ) == [(sharing, people)]


def test_colon_in_namespace_does_not_cause_identity_collision(spark):
    profiles_df = create_profiles_df(
        spark,
        make_profile(1, ECID="x:y"),
        make_profile(2, CRMID="c", **{"ECID:x": "y"}),
    )
    assert rows(persons.identity_graph_resolution(profiles_df)) == [("x:y", None, None)]
