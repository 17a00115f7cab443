"""Tests for the machine learning models, evaluated on held-out data."""

import math
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.building import (
    NOW,
    ago,
    make_arrow_table,
    at,
    make_event,
    create_events_df,
    make_registration,
)
from tests.comparing import assert_same_result, query, rows, sorted_rows
from trailtally.models import matching
from trailtally.models.churn import score_churn, train_churn_model
from trailtally.models.forecast import forecast_active_users
from trailtally.models.propensity import (
    build_first_event_features,
    registration_propensity,
)
from trailtally.models.segments import MEASURES, visitor_segments
from trailtally.operators.identity import customer_links
from trailtally.operators.timeframe import filter_before
from trailtally.plans import predictions
from trailtally.plans.defaults import AS_OF
from trailtally.plans.locations import load_events, load_profiles, load_sightings
from trailtally.plans.sql import load_statement
from trailtally.schemas import SIGHTING_SCHEMA


@pytest.fixture(scope="module")
def shop(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def shop_events(shop):
    return (
        query(shop, load_statement("event_rows"))
        .to_pandas()
        .dropna(subset=["ecid", "event_ts"])
    )


def area_under_roc(labels, scores):
    num_positives, ranks = labels.sum(), scores.rank()
    return (ranks[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def test_churn_model_beats_recency_baseline_and_scores_match_after_reload(
    spark, shop, shop_events, tmp_path
):
    result = predictions.churn_prediction(
        spark, shop, output_dir=str(tmp_path)
    ).toArrow()
    scores_pdf = result.to_pandas().set_index("ecid")

    cutoff = pd.Timestamp("2023-11-01")
    days_from_cutoff = (shop_events.event_ts - cutoff).dt.days
    last_event_ts = (
        shop_events[
            days_from_cutoff.between(-90, -1) & (shop_events.ingested_at < cutoff)
        ]
        .groupby("ecid")
        .event_ts.max()
    )
    retained_ecids = set(shop_events[days_from_cutoff.between(0, 59)].ecid)
    assert scores_pdf.churned.to_dict() == {
        ecid: ecid not in retained_ecids for ecid in last_event_ts.index
    }
    assert scores_pdf.churn_probability.between(0, 1).all()
    recency_auc = area_under_roc(
        scores_pdf.churned, (cutoff - last_event_ts)[scores_pdf.index]
    )
    assert (
        area_under_roc(scores_pdf.churned, scores_pdf.churn_probability) > recency_auc
    )

    assert_same_result(
        predictions.churn_prediction(
            spark, shop, train=False, output_dir=str(tmp_path)
        ),
        result,
    )


def test_churn_model_scores_every_candidate_in_edge_case_data(spark, awkward_dir):
    scores = predictions.churn_prediction(spark, awkward_dir).toArrow()
    candidates_sql = f"SELECT ecid, churned FROM ({load_statement('churn_model_dataset')}) WHERE cutoff_date = '2023-11-01'"
    assert_same_result(
        scores.drop_columns("churn_probability"), query(awkward_dir, candidates_sql)
    )
    assert all(
        0 < probability < 1 for (probability,) in rows(scores, "churn_probability")
    )


def test_churn_scores_ignore_data_ingested_after_cutoff(spark, data_root):
    events_df = load_events(spark, f"{data_root}/sf0.01")
    cutoff = date(2023, 11, 1)
    model = train_churn_model(events_df, date(2023, 9, 1))
    pre_cutoff_df = filter_before(events_df, cutoff).where(
        F.col("ingested_at") < "2023-11-01T00:00:00Z"
    )
    assert_same_result(
        *(
            score_churn(model, df, cutoff).drop("churned")
            for df in (events_df, pre_cutoff_df)
        )
    )


def test_propensity_beats_random_baseline_on_holdout_visitors(spark, shop, shop_events):
    scores_pdf = (
        predictions.registration_propensity(spark, shop)
        .toArrow()
        .to_pandas()
        .set_index("ecid")
    )

    first_event_ts = shop_events.groupby("ecid").event_ts.min()
    first_event_ts = first_event_ts[
        (first_event_ts >= "2023-10-01") & (first_event_ts < "2023-12-27")
    ]
    registrations_pdf = shop_events.query(
        "event_type == 'web.formFilledOut' and event_name == 'user_registration'"
    )
    time_to_register = (
        registrations_pdf.groupby("ecid").event_ts.min().reindex(first_event_ts.index)
        - first_event_ts
    )
    assert (
        scores_pdf.registered.to_dict()
        == (time_to_register <= pd.Timedelta(days=7)).to_dict()
    )
    assert area_under_roc(scores_pdf.registered, scores_pdf.probability) > 0.55


def test_registration_label_horizon_is_inclusive(spark):
    events_df = create_events_df(
        spark,
        *(make_event(ecid, ago(days=7)) for ecid in ("in time", "late", "never")),
        make_registration("in time"),
        make_registration("late", ago(microseconds=-1)),
    )
    assert sorted_rows(build_first_event_features(events_df), "ecid", "registered") == [
        ("in time", True),
        ("late", False),
        ("never", False),
    ]


def test_propensity_scores_null_and_unseen_categories_with_single_class_training_data(
    spark,
):
    events_df = create_events_df(
        spark,
        *(make_event(f"old{i}", at("2023-03-01"), campaign="spring") for i in range(3)),
        make_event("unseen", at("2023-10-05"), campaign="autumn"),
        make_event("null", at("2023-10-05"), eventType=None),
    )
    scores = rows(
        registration_propensity(events_df, "2023-10-01", "2023-11-01"), "probability"
    )
    assert len(scores) == 2 and all(0 <= probability < 0.5 for (probability,) in scores)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_have_low_inertia_and_assign_visitors_to_nearest_centroid(
    spark, data_root, scale
):
    visitors_pdf = (
        predictions.visitor_segments(spark, f"{data_root}/{scale}")
        .toArrow()
        .to_pandas()
    )
    log_features = np.log1p(visitors_pdf[list(MEASURES)])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(visitors_pdf.segment).mean()
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(scaled_features)), visitors_pdf.segment
    ]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert visitors_pdf.groupby(list(MEASURES)).segment.nunique().max() == 1
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.35 * (scaled_features**2).to_numpy().sum()


def test_segment_measures_match_sql_on_edge_case_data(spark, awkward_dir):
    measures_sql = f"""
        SELECT ecid, count(*) AS events, count(DISTINCT event_ts::DATE) AS active_days,
            (DATE '2024-01-03' - max(event_ts)::DATE)::INT AS days_inactive
        FROM ({load_statement("event_rows")})
        WHERE ecid IS NOT NULL AND event_ts >= '2023-01-03 12:00:00' AND event_ts < '2024-01-03 12:00:00'
        GROUP BY ecid
    """
    assert_same_result(
        predictions.visitor_segments(spark, awkward_dir).drop("segment"),
        query(awkward_dir, measures_sql),
    )


def test_identical_visitors_form_one_segment(spark):
    events_df = create_events_df(
        spark,
        make_event("a", ago(days=2)),
        make_event("b", ago(days=2)),
        make_event(None, ago(days=2)),
    )
    assert sorted_rows(visitor_segments(events_df, AS_OF)) == [
        ("a", 1, 1, 2, 0),
        ("b", 1, 1, 2, 0),
    ]


def test_distinct_feature_vectors_get_separate_segments_when_fewer_than_k(spark):
    events_df = create_events_df(
        spark,
        make_event("a", ago(days=2)),
        *[make_event("b", ago(days=2))] * 2,
        *[make_event("c", ago(days=2))] * 9,
    )
    assert sorted_rows(visitor_segments(events_df, AS_OF), "ecid", "segment") == [
        ("a", 0),
        ("b", 1),
        ("c", 2),
    ]


def test_forecast_error_is_within_tolerance_of_seasonal_naive_baseline(
    spark, shop, shop_events
):
    forecast_pdf = predictions.active_users_forecast(spark, shop).toArrow().to_pandas()
    active_user_days = set(
        zip(shop_events.channel, shop_events.event_ts.dt.date, shop_events.ecid)
    )
    daily_users = Counter((channel, day) for channel, day, _ in active_user_days)
    forecast_keys = list(zip(forecast_pdf.channel, forecast_pdf.event_date))
    seasonal_baseline = [
        daily_users[channel, date(2023, 11, 27) + timedelta(days=day.weekday())]
        for channel, day in forecast_keys
    ]
    assert (
        len(set(forecast_keys))
        == len(forecast_keys)
        == 14 * shop_events.channel.nunique(dropna=False)
    )
    assert list(forecast_pdf.actual_users) == [
        daily_users[key] for key in forecast_keys
    ]
    total_abs_error = (
        (forecast_pdf.forecast_users - forecast_pdf.actual_users).abs().sum()
    )
    assert (
        total_abs_error
        <= 1.25 * (forecast_pdf.actual_users - seasonal_baseline).abs().sum()
    )


def test_forecast_does_not_leak_future_data(spark, awkward_dir):
    events_df = load_events(spark, awkward_dir)
    start_date = date(2023, 12, 4)
    with_future_df, without_future_df = (
        forecast_active_users(df, start_date)
        for df in (events_df, filter_before(events_df, start_date))
    )
    assert_same_result(
        with_future_df.drop("actual_users"), without_future_df.drop("actual_users")
    )
    assert all(
        0 <= value < math.inf for (value,) in rows(without_future_df, "forecast_users")
    )


def test_identity_match_equals_brute_force_pairwise_scoring(spark):
    rng = random.Random(3)
    customer_traits = {
        f"c{i}": (rng.choice("AB"), rng.choice("xyz"), rng.randrange(24))
        for i in range(25)
    }
    customer_by_ecid = {f"v{i}": rng.choice(list(customer_traits)) for i in range(120)}

    def make_random_event(ecid):
        country, section, hour = customer_traits[
            (
                customer_by_ecid[ecid]
                if rng.random() < 0.7
                else rng.choice(list(customer_traits))
            )
        ]
        page = rng.choice([f"{section}/item", f"{section}/item", "home", None])
        return make_event(
            ecid,
            ago(days=rng.randrange(40), hours=hour),
            country=rng.choice([country] * 5 + [None]),
            page=page,
        )

    events_df = create_events_df(spark, *map(make_random_event, customer_by_ecid))
    links = list(customer_by_ecid.items())[:80]
    links_df = spark.createDataFrame(pd.DataFrame(links, columns=["ecid", "crmid"]))
    sighting_rows = [
        {"ecid": ecid, "network": rng.choice([customer, "carrier"]), "seen_at": NOW}
        for ecid, customer in customer_by_ecid.items()
    ]
    sightings_df = spark.createDataFrame(
        make_arrow_table(sighting_rows, SIGHTING_SCHEMA)
    )
    traits_df = matching.extract_browser_traits(events_df, sightings_df)
    traits_by_ecid = {
        ecid: dict(zip(matching.TRAITS, values)) for ecid, *values in rows(traits_df)
    }
    persistence_by_trait = matching.estimate_trait_persistence(
        links_df.join(traits_df, "ecid")
    )

    def compute_likelihood_ratio(unlinked_ecid, linked_ecid):
        def compute_trait_factor(trait, persistence):
            value = traits_by_ecid[unlinked_ecid][trait]
            is_match = value is not None and value == traits_by_ecid[linked_ecid][trait]
            frequency = sum(
                traits_by_ecid[ecid][trait] == value for ecid, _ in links
            ) / len(links)
            return 1 - persistence + (persistence / frequency if is_match else 0)

        return math.prod(
            compute_trait_factor(trait, persistence)
            for trait, persistence in persistence_by_trait.items()
        )

    matches = rows(
        matching.probabilistic_identity_match(
            events_df, links_df, sightings_df, known_share=0.8
        )
    )
    assert {match[0] for match in matches} == set(customer_by_ecid) - dict(links).keys()
    for unlinked_ecid, crmid, _, tie_count, probability, proposed in matches:
        scores = [
            (compute_likelihood_ratio(unlinked_ecid, ecid), customer)
            for ecid, customer in links
        ]
        top_candidates = [
            customer
            for score, customer in scores
            if score == pytest.approx(max(scores)[0])
        ]
        assert probability == pytest.approx(
            max(scores)[0] / (sum(score for score, _ in scores) + len(links) / 4)
        )
        assert (proposed, crmid, tie_count) == (
            probability > 0.5,
            min(top_candidates) if proposed else None,
            len(top_candidates),
        )


def test_identity_match_proposes_known_customers_for_unlinked_browsers_only(
    spark, awkward_dir
):
    linked_ecids, known_crmids = map(
        set, zip(*rows(customer_links(load_profiles(spark, awkward_dir))))
    )
    matches = rows(
        predictions.probabilistic_identity_match(spark, awkward_dir),
        "ecid",
        "crmid",
        "match_probability",
    )
    assert len({ecid for ecid, _, _ in matches}) == len(matches) > 0
    assert all(
        ecid not in linked_ecids and crmid in {None, *known_crmids} and 0 < p < 1
        for ecid, crmid, p in matches
    )


def test_identity_match_maintains_precision_when_many_browsers_have_no_known_customer(
    spark, data_root
):
    data_dir = f"{data_root}/sf0.1"
    links_pdf = (
        customer_links(load_profiles(spark, data_dir))
        .toArrow()
        .to_pandas()
        .sort_values(["crmid", "ecid"])
    )
    customer_fold = links_pdf.groupby("crmid").ngroup() % 4
    holdout_pdf = links_pdf[
        (customer_fold == 0)
        | (customer_fold == 1) & (links_pdf.groupby("crmid").cumcount() == 1)
    ]
    training_links_df = spark.createDataFrame(
        links_pdf[~links_pdf.ecid.isin(holdout_pdf.ecid)]
    )
    matches_df = matching.probabilistic_identity_match(
        load_events(spark, data_dir), training_links_df, load_sightings(spark, data_dir)
    )
    evaluation_pdf = holdout_pdf.assign(findable=customer_fold == 1).merge(
        matches_df.toArrow().to_pandas(), on="ecid", suffixes=("", "_found")
    )
    is_correct = evaluation_pdf.crmid == evaluation_pdf.crmid_found
    assert is_correct[evaluation_pdf.proposed].mean() > 0.7 and is_correct.sum() >= 10
    assert evaluation_pdf.proposed[~evaluation_pdf.findable].mean() < 0.01


@pytest.mark.parametrize(
    "job",
    [
        predictions.churn_prediction,
        predictions.registration_propensity,
        predictions.visitor_segments,
        predictions.active_users_forecast,
        predictions.probabilistic_identity_match,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0
