"""Identity resolution jobs that link visitors to customers and persons."""

from pyspark.sql import DataFrame, SparkSession

from trailtally.functions.clock import Instant, instant
from trailtally.incremental.profiles import Persons, generate_batch_name
from trailtally.operators import customers, identity, link_history, persons, stitching
from trailtally.plans.defaults import AS_OF
from trailtally.plans.locations import (
    resolve_job_folder,
    load_events,
    load_incoming_profiles,
    load_profiles,
)
from trailtally.sources.exports import publish


def identity_resolution(
    spark: SparkSession,
    data_dir: str,
    as_of: Instant | None = AS_OF,
    days: int = 7,
    prune_years: bool = False,
) -> DataFrame:
    """Aggregate recent events per identity link (customer ID, visitor ID and email)."""
    profiles = load_profiles(spark, data_dir)
    events = load_events(spark, data_dir)
    return identity.identity_resolution(
        profiles, events, as_of, days, prune_years=prune_years
    )


def identity_resolution_deduped(
    spark: SparkSession, data_dir: str, as_of: Instant | None = AS_OF, days: int = 7
) -> DataFrame:
    """Aggregate recent events up to ``as_of`` per deduplicated link, avoiding double counting from primary flags."""
    as_of_ts = instant(as_of)
    profiles = load_profiles(spark, data_dir)
    events = load_events(spark, data_dir)
    return identity.identity_resolution(
        profiles, events, as_of_ts, days, dedupe_links=True, until=as_of_ts
    )


def identity_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the distinct visitor-to-customer links in the profile export for downstream jobs."""
    links = identity.identity_links(load_profiles(spark, data_dir))
    return publish(links, resolve_job_folder(spark, output_dir, "identity_links"))


def join_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join linked visitors' events to their customer identities for event-level analysis by customer."""
    links = identity.identity_links(load_profiles(spark, data_dir))
    return identity.join_identities(load_events(spark, data_dir), links)


def identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visitor IDs, emails and phone numbers linked to more than one customer in the profile export."""
    return identity.identity_conflicts(load_profiles(spark, data_dir))


def event_identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each event to the customer last signed in on its browser, not to every user of a shared device."""
    return stitching.event_identity_stitching(load_events(spark, data_dir))


def customers_at_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each event to the customers linked to its visitor at event time, based on the profile history."""
    periods = link_history.build_link_periods(
        load_profiles(spark, data_dir), load_incoming_profiles(spark, data_dir)
    )
    return link_history.customers_at_event_time(load_events(spark, data_dir), periods)


def daily_active_customers(
    spark: SparkSession, data_dir: str, as_of: Instant | None = AS_OF, days: int = 30
) -> DataFrame:
    """Count daily active customers and the active visitors that resolve to a customer."""
    return customers.daily_active_customers(
        load_events(spark, data_dir), load_profiles(spark, data_dir), as_of, days
    )


def customer_churn(
    spark: SparkSession, data_dir: str, as_of: Instant | None = AS_OF
) -> DataFrame:
    """Compute churn per customer across all linked browsers, so switching devices does not count as churn."""
    return customers.customer_churn(
        load_events(spark, data_dir), load_profiles(spark, data_dir), as_of
    )


def customer_summary(
    spark: SparkSession, data_dir: str, as_of: Instant | None = AS_OF
) -> DataFrame:
    """Return one row per customer with activity, registration and last known channel across all linked browsers."""
    return customers.customer_summary(
        load_events(spark, data_dir), load_profiles(spark, data_dir), as_of
    )


def cross_device_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer overlap for each pair of device types, which the per-device report double counts."""
    return customers.cross_device_overlap(
        load_events(spark, data_dir), load_profiles(spark, data_dir)
    )


def identity_graph_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the identity-to-person mapping, with one person per connected component of the identity graph."""
    components = persons.identity_graph_components(load_profiles(spark, data_dir))
    return publish(
        components, resolve_job_folder(spark, output_dir, "identity_graph_components")
    )


def identity_graph_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each visitor to the nearest customer in the identity graph, even if no single profile contains both."""
    return persons.identity_graph_resolution(load_profiles(spark, data_dir))


def identity_graph_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the incoming profiles into the stored person table and return the new identities and merged persons."""
    person_table = Persons(
        spark, resolve_job_folder(spark, output_dir, "identity_graph_update")
    )
    person_table.apply(load_profiles(spark, data_dir), "export")
    batch_name = generate_batch_name()
    person_table.apply(load_incoming_profiles(spark, data_dir), batch_name)
    return person_table.changed_by(batch_name)


def person_activity(
    spark: SparkSession,
    data_dir: str,
    max_profiles: int = persons.MAX_PROFILES_PER_IDENTITY,
) -> DataFrame:
    """Count monthly active persons rather than visitors, ignoring placeholder IDs shared by many profiles."""
    return persons.person_activity(
        load_events(spark, data_dir), load_profiles(spark, data_dir), max_profiles
    )
