"""Resolve persons as the connected components of the identity graph defined by profiles.

An identity is a namespace with a non-empty id, at any position in a profile row. Each identity in a row
is linked to the row's minimum identity, so a row of n identities produces n edges rather than all pairs.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailtally.functions.clock import utc_month
from trailtally.functions.identity import (
    CUSTOMER_NAMESPACE,
    VISITOR_NAMESPACE,
    all_identities,
)
from trailtally.operators.events import visitor_events
from trailtally.operators.graph import connected_components, find_nearest_sources
from trailtally.operators.keyed import build_key_filter
from trailtally.operators.skew import lookup_join, salted_join
from trailtally.workspace import checkpoint_eagerly

MAX_PROFILES_PER_IDENTITY = 10


def identity_graph_components(profiles: DataFrame) -> DataFrame:
    """Return each ``identity``, formatted as ``namespace:id``, with its component's minimum identity and size."""
    return connected_components(_build_edges(profiles)).toDF(
        "identity", "person_id", "person_size"
    )


def compute_person_changes(persons: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the rows that new profiles add to or reassign in an ``(identity, person_id)`` table.

    Each stored person is represented by its id alone, so the graph size depends on the new
    profiles rather than on the whole table.
    """
    stored = persons.select("identity", F.col("person_id").alias("old_person_id"))
    edges = checkpoint_eagerly(_build_edges(profiles).distinct())
    incoming_identities = edges.select(F.col("b").alias("identity"))
    existing_mappings = checkpoint_eagerly(
        stored.transform(build_key_filter(incoming_identities, ["identity"]))
    )
    components = checkpoint_eagerly(
        connected_components(edges.union(existing_mappings)).select("node", "component")
    )
    id_changes = components.toDF("old_person_id", "person_id").filter(
        F.col("old_person_id") != F.col("person_id")
    )
    new_identities = incoming_identities.distinct().join(
        existing_mappings, "identity", "left_anti"
    )
    new_mappings = new_identities.join(
        components.toDF("identity", "person_id"), "identity"
    )
    return lookup_join(stored, id_changes, "old_person_id").unionByName(
        new_mappings, allowMissingColumns=True
    )


def identity_graph_resolution(profiles: DataFrame) -> DataFrame:
    """Return each browser's nearest customer and the distance in ``hops``, breaking ties by lowest customer id.

    A row with a customer id resolves all its identities at one hop, and no shortest path passes
    through it. Only rows without a customer need to be traversed.
    """
    customers = F.filter(
        _non_empty_identities(),
        lambda identity: identity["namespace"] == CUSTOMER_NAMESPACE,
    )
    profile_nodes = profiles.select(
        _sorted_identity_names(_node_id).alias("nodes"),
        F.array_min(customers["id"]).alias("source"),
    )
    seeds = profile_nodes.filter(F.col("source").isNotNull()).select(
        F.explode("nodes").alias("node"), F.lit(1).alias("hops"), "source"
    )
    members = (
        profile_nodes.filter(F.col("source").isNull() & (F.size("nodes") > 1))
        .select(_row_key("nodes").alias("group"), "nodes")
        .distinct()
        .select("group", F.explode("nodes").alias("node"))
    )
    browsers = profiles.select(
        F.explode(F.col("identityMap")[VISITOR_NAMESPACE]["id"]).alias("ecid")
    ).filter(F.col("ecid") != "")
    return (
        browsers.distinct()
        .withColumn("node", _node_id(F.lit(VISITOR_NAMESPACE), F.col("ecid")))
        .join(find_nearest_sources(members, seeds), "node", "left")
        .select("ecid", F.col("source").alias("crmid"), "hops")
    )


def person_activity(
    events: DataFrame,
    profiles: DataFrame,
    max_profiles: int = MAX_PROFILES_PER_IDENTITY,
) -> DataFrame:
    """Count monthly active browsers and persons.

    An identity shared by more than ``max_profiles`` profiles is treated as a placeholder and excluded
    from the graph. Each unknown or placeholder browser counts as a separate person.
    """
    profile_nodes = checkpoint_eagerly(
        profiles.select("profile_id", _sorted_identity_names(_node_id).alias("nodes"))
        .withColumn("group", _row_key("nodes"))
        .distinct()
        .select("profile_id", "group", F.explode("nodes").alias("node"))
    )
    profile_counts = profile_nodes.groupBy("node").agg(
        F.count_distinct("profile_id").alias("profiles")
    )
    valid_nodes = salted_join(
        profile_nodes,
        profile_counts.filter(F.col("profiles") > max_profiles),
        "node",
        "left_anti",
    )
    min_node = F.min("node").over(Window.partitionBy("profile_id", "group"))
    persons = connected_components(
        valid_nodes.select(min_node.alias("a"), F.col("node").alias("b"))
    )
    return (
        visitor_events(events)
        .select(utc_month("event_ts").alias("month"), "ecid")
        .distinct()
        .withColumn("node", _node_id(F.lit(VISITOR_NAMESPACE), F.col("ecid")))
        .join(persons, "node", "left")
        .groupBy("month")
        .agg(
            F.count("*").alias("visitors"),
            F.count_distinct(F.coalesce("component", "node")).alias("persons"),
        )
    )


def _non_empty_identities() -> Column:
    return F.filter(all_identities(), lambda identity: identity["id"] != "")


def _identity_label(namespace: Column, value: Column) -> Column:
    return F.concat_ws(":", namespace, value)


def _node_id(namespace: Column, value: Column) -> Column:
    """Build a length-prefixed node id that is unambiguous even if the namespace contains a colon."""
    return F.concat_ws(":", F.length(namespace), namespace, value)


def _sorted_identity_names(formatter: Callable[[Column, Column], Column]) -> Column:
    names = F.transform(
        _non_empty_identities(),
        lambda identity: formatter(identity["namespace"], identity["id"]),
    )
    return F.sort_array(F.array_distinct(names))


def _row_key(names_col: str) -> Column:
    return F.sha2(F.to_json(names_col), 256)


def _build_edges(profiles: DataFrame) -> DataFrame:
    profile_identities = profiles.select(
        _sorted_identity_names(_identity_label).alias("names")
    )
    return profile_identities.select(
        F.get("names", 0).alias("a"), F.explode("names").alias("b")
    )
