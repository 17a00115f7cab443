"""Registration predicates and acquisition channel attribution."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event types, and the names that identify the sign-up form and page.
PAGE_VIEW = "web.pageView"
FORM_STARTED = "web.formStarted"
FORM_COMPLETED = "web.formFilledOut"
REGISTRATION_FORM = "user_registration"
SIGNUP_PAGE = "signup"

# Mapping from campaign medium to acquisition channel, and the substring that identifies a search referrer.
CHANNEL_BY_MEDIUM = {"cpc": "Paid Search", "email": "Email", "social": "Paid Social"}
SEARCH_MARKER = "google"


def is_registration() -> Column:
    """Check whether a flattened event completes the sign-up form. May be null if its type or name is null."""
    return (F.col("event_type") == FORM_COMPLETED) & (
        F.col("event_name") == REGISTRATION_FORM
    )


def is_registration_start() -> Column:
    """Check whether a flattened event starts the sign-up form. May be null if its type or name is null."""
    return (F.col("event_type") == FORM_STARTED) & (
        F.col("event_name") == REGISTRATION_FORM
    )


def is_search_referrer(referrer: Column) -> Column:
    """Check whether the URL contains ``SEARCH_MARKER`` anywhere (case-sensitive)."""
    return referrer.contains(SEARCH_MARKER)


def acquisition_channel(medium: Column, referrer: Column) -> Column:
    """Attribute a visit to a channel by known campaign medium, falling back to the referrer.

    Matching is case-sensitive and untrimmed. Only a null referrer is direct; an empty one is not.
    """
    campaign_channels = [
        F.when(medium == tag, channel) for tag, channel in CHANNEL_BY_MEDIUM.items()
    ]
    referrer_channel = (
        F.when(referrer.isNull(), "Direct")
        .when(is_search_referrer(referrer), "Organic Search")
        .otherwise("Other")
    )
    return F.coalesce(*campaign_channels, referrer_channel)


def page_section(page: Column) -> Column:
    """Return the part of a page name before its first slash."""
    return F.substring_index(page, "/", 1)


def referrer_host(url: Column) -> Column:
    """Extract a URL's host in ASCII lowercase, without credentials or port. Return null if there is no host.

    ``parse_url`` is not used because it rejects the whole URL when only the path is invalid.
    """
    authority = F.regexp_extract(url, r"\A[A-Za-z]+://(?:[^/?#]*@)?([^/?#]*)", 1)
    host = F.regexp_replace(authority, r":[0-9]*\z", "")
    return F.nullif(
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit("")
    )
