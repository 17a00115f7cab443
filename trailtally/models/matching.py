"""Match unlinked browsers to customers by probabilistic record linkage on behavioural traits.

Uses the Fellegi-Sunter model (A Theory for Record Linkage, 1969). A customer's second browser retains
each trait with a probability estimated from the linked browsers, and otherwise takes a random value from
the population distribution. Agreement on a rare value is therefore strong evidence. Most unlinked
browsers belong to no known customer, so a no-match hypothesis is weighed against all candidate links.

Every candidate is scored without a pairwise join of browsers. A link's likelihood depends only on the set
of traits on which it agrees, so link counts are pre-aggregated per trait subset, and each unlinked
browser is joined on its own few subsets.
"""

import math
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailtally.functions.clock import DAY, time_bucket
from trailtally.functions.marketing import page_section
from trailtally.operators.events import visitor_events
from trailtally.operators.skew import salted_join
from trailtally.workspace import checkpoint_eagerly

TRAITS = ("place", "interest", "daypart", "arrival")
MATCH_PRIOR = 0.2
MIN_PROBABILITY = 0.5
DAYPART = timedelta(hours=6)
ARRIVAL_PERIOD = timedelta(days=14)

_MAX_PERSISTENCE = 0.99


def infer_home_networks(sightings: DataFrame) -> DataFrame:
    """Select each browser's home ``network``: the shared one with the highest ratio of its visits to browser count."""
    visits = checkpoint_eagerly(
        sightings.filter((F.col("ecid") != "") & (F.col("network") != ""))
        .groupBy("ecid", "network")
        .agg(F.count_distinct("seen_at").alias("visits"))
    )
    shared_networks = (
        visits.groupBy("network")
        .agg(F.count("*").alias("browsers"))
        .filter(F.col("browsers") > 1)
    )
    top_network = F.max(
        F.struct((F.col("visits") / F.col("browsers")).alias("weight"), "network")
    )
    return (
        salted_join(visits, shared_networks, "network")
        .groupBy("ecid")
        .agg(top_network["network"].alias("network"))
    )


def extract_browser_traits(events: DataFrame, sightings: DataFrame) -> DataFrame:
    """Extract each browser's location, most frequent shop section and daypart, and first-seen time bucket.

    Network almost always determines country, so they are combined into one trait to avoid double-counting evidence.
    """
    observations = visitor_events(events).select(
        "ecid",
        "event_ts",
        F.col("country_code").alias("country"),
        F.when(F.col("page").contains("/"), page_section(F.col("page"))).alias(
            "interest"
        ),
        F.pmod(time_bucket("event_ts", DAYPART), DAY // DAYPART)
        .cast("string")
        .alias("daypart"),
    )
    trait_cols = ["country", "interest", "daypart"]
    counts = (
        observations.unpivot(["ecid", "event_ts"], trait_cols, "trait", "value")
        .dropna()
        .groupBy("ecid", "trait", "value")
        .agg(F.count("*").alias("events"), F.min("event_ts").alias("event_ts"))
    )

    def most_frequent(trait: str) -> Column:
        return F.max(F.when(F.col("trait") == trait, F.struct("events", "value")))[
            "value"
        ]

    event_traits = counts.groupBy("ecid").agg(
        *[most_frequent(trait).alias(trait) for trait in trait_cols],
        time_bucket(F.min("event_ts"), ARRIVAL_PERIOD).cast("string").alias("arrival"),
    )
    place = F.nullif(F.concat_ws("/", "country", "network"), F.lit(""))
    return (
        event_traits.join(infer_home_networks(sightings), "ecid", "left")
        .withColumn("place", place)
        .select("ecid", *TRAITS)
    )


def estimate_trait_persistence(linked_df: DataFrame) -> dict[str, float]:
    """Estimate each trait's chance-corrected agreement between a customer's browsers, weighting customers equally."""
    counts = (
        linked_df.unpivot("crmid", list(TRAITS), "trait", "value")
        .dropna()
        .groupBy("trait", "crmid", "value")
        .count()
    )
    num_browsers = F.col("count").cast("double")
    agreement = F.try_divide(
        F.sum(num_browsers * (num_browsers - 1)),
        F.sum(num_browsers) * (F.sum(num_browsers) - 1),
    )
    observed_df = (
        counts.groupBy("trait", "crmid")
        .agg(agreement.alias("rate"))
        .groupBy("trait")
        .agg(F.avg("rate"))
    )
    expected_df = (
        counts.groupBy("trait", "value")
        .agg(F.sum("count").alias("count"))
        .groupBy("trait")
        .agg(agreement)
    )
    estimates = {
        trait: min(max((observed - expected) / (1 - expected), 0.0), _MAX_PERSISTENCE)
        for trait, observed, expected in observed_df.join(
            expected_df, "trait"
        ).collect()
        if observed is not None and expected < 1
    }
    return {trait: estimates.get(trait, 0.0) for trait in TRAITS}


def probabilistic_identity_match(
    events: DataFrame,
    links: DataFrame,
    sightings: DataFrame,
    known_share: float = MATCH_PRIOR,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Find the most likely customer for each browser absent from the distinct ``(ecid, crmid)`` links.

    ``known_share`` is the prior probability that such a browser belongs to a known customer. ``match_probability``
    is the best link's posterior over all links and the no-match hypothesis, ``shared_traits`` lists its matching
    traits, and ``equally_likely`` counts the links with the same evidence. A match is ``proposed`` and its ``crmid``
    populated only if the probability exceeds ``min_probability``. Browsers with no matching traits are omitted.
    """
    traits = checkpoint_eagerly(extract_browser_traits(events, sightings))
    linked_df = checkpoint_eagerly(salted_join(links, traits, "ecid"))
    unlinked_df = traits.join(linked_df.select("ecid").distinct(), "ecid", "left_anti")
    persistence = {
        trait: rate
        for trait, rate in estimate_trait_persistence(linked_df).items()
        if rate > 0
    }
    best_matches = _select_best_matches(
        _aggregate_candidate_links(unlinked_df, linked_df, list(persistence)),
        persistence,
        known_share,
    )
    is_proposed = F.col("match_probability") > min_probability
    return best_matches.withColumns(
        {"crmid": F.when(is_proposed, F.col("crmid")), "proposed": is_proposed}
    )


def _aggregate_candidate_links(
    unlinked_df: DataFrame, linked_df: DataFrame, traits: list[str]
) -> DataFrame:
    """For each unlinked browser, map its trait subsets to the count and minimum ``crmid`` of the matching links."""
    link_stats = (
        _explode_trait_subsets(linked_df, "crmid", traits)
        .groupBy("signature")
        .agg(
            F.struct(F.count("*").alias("links"), F.min("crmid").alias("crmid")).alias(
                "crowd"
            )
        )
    )
    return (
        salted_join(
            _explode_trait_subsets(unlinked_df, "ecid", traits), link_stats, "signature"
        )
        .groupBy("ecid")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("subset", "crowd"))).alias(
                "crowds"
            )
        )
    )


def _select_best_matches(
    browsers: DataFrame, persistence: Mapping[str, float], known_share: float
) -> DataFrame:
    shared_traits = F.concat_ws(
        ",",
        *[F.when(_has_trait(index), trait) for index, trait in enumerate(persistence)],
    )
    candidate = F.struct(
        _likelihood_ratio(persistence, whole=True).alias("likelihood"),
        shared_traits.alias("shared"),
        "crowd",
    )
    no_match_weight = (
        F.max(F.col("crowds")[0]["links"]) * (1 - known_share) / known_share
    )
    total = (
        F.sum(_likelihood_ratio(persistence, whole=False) * F.col("crowd.links"))
        + no_match_weight
    )
    return (
        browsers.select("*", F.explode("crowds").alias("subset", "crowd"))
        .groupBy("ecid")
        .agg(F.max(candidate).alias("best"), total.alias("total"))
        .filter(F.col("best.shared") != "")
        .select(
            "ecid",
            "best.crowd.crmid",
            F.col("best.shared").alias("shared_traits"),
            F.col("best.crowd.links").alias("equally_likely"),
            F.least(F.col("best.likelihood") / F.col("total"), F.lit(1.0)).alias(
                "match_probability"
            ),
        )
    )


def _explode_trait_subsets(
    browsers: DataFrame, id_col: str, traits: list[str]
) -> DataFrame:
    """Return one row per browser and ``subset`` bitmask of non-null traits, with their values as a ``signature``."""
    subsets = browsers.withColumn(
        "subset", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(traits) - 1)))
    )
    for index, trait in enumerate(traits):
        subsets = subsets.filter(~_has_trait(index) | F.col(trait).isNotNull())
    values = [
        F.when(_has_trait(index), F.col(trait)) for index, trait in enumerate(traits)
    ]
    return subsets.select(
        id_col,
        "subset",
        F.array(F.col("subset").cast("string"), *values).alias("signature"),
    )


def _likelihood_ratio(persistence: Mapping[str, float], whole: bool) -> Column:
    """Return the likelihood ratio of a link agreeing on exactly the subset if ``whole``, else only the subset's term.

    Each trait contributes a factor of ``(1 - p) + p * agrees / frequency``. Expanding the product gives one term
    per subset of the agreeing traits. Weighting each term by the number of links that agree on at least that
    subset and summing gives the total likelihood over all links.
    """
    link_stats = F.col("crowds")

    def trait_factor(index: int, rate: float) -> Column:
        agreement_weight = (
            rate * link_stats[0]["links"] / link_stats[1 << index]["links"]
        )
        return F.when(
            _has_trait(index), agreement_weight + (1 - rate if whole else 0)
        ).otherwise(1 - rate)

    return math.prod(
        (trait_factor(index, rate) for index, rate in enumerate(persistence.values())),
        start=F.lit(1.0),
    )


def _has_trait(index: int) -> Column:
    return F.getbit("subset", F.lit(index)) == 1
