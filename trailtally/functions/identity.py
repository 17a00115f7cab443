"""Accessors for ``identityMap``, which maps a namespace to an ordered list of ``(id, primary)`` entries.

A null map, a missing key, an empty list and a null entry all return null instead of raising an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Namespaces for browser ids, customer ids and hashed email addresses. Keys are case-sensitive.
VISITOR_NAMESPACE = "ECID"
CUSTOMER_NAMESPACE = "CRMID"
EMAIL_NAMESPACE = "Email"


def identity_id(namespace: str) -> Column:
    """Return the id of the namespace's first entry, whether or not that entry is primary."""
    return _first_entry(namespace)["id"]


def identity_is_primary(namespace: str) -> Column:
    """Return the ``primary`` flag of the namespace's first entry."""
    return _first_entry(namespace)["primary"]


def identity_link_columns() -> list[Column]:
    """Return the id columns of a visitor-to-customer link: ``ecid``, ``crmid`` and ``email_hash``."""
    return [
        identity_id(VISITOR_NAMESPACE).alias("ecid"),
        identity_id(CUSTOMER_NAMESPACE).alias("crmid"),
        identity_id(EMAIL_NAMESPACE).alias("email_hash"),
    ]


def all_identities() -> Column:
    """Flatten all entries with a non-null id, across namespaces, into an array of ``(namespace, id)``."""

    def with_namespace(namespace: Column, entries: Column) -> Column:
        ids = F.array_compact(entries["id"])
        return F.transform(
            ids, lambda value: F.struct(namespace.alias("namespace"), value.alias("id"))
        )

    return F.flatten(
        F.array_compact(F.map_values(F.transform_values("identityMap", with_namespace)))
    )


def _first_entry(namespace: str) -> Column:
    return F.get(F.col("identityMap")[namespace], 0)
