"""Schema definitions and validation for the input tables."""

from collections.abc import Iterator

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Table names, the event table's partition column, and the struct that holds site-specific fields.
EVENT_TABLE = "experience_events"
FEED_TABLE = "event_feed"
PROFILE_TABLE = "profile_snapshot_export"
INCOMING_PROFILE_TABLE = "profile_incoming"
QUERY_LOG_TABLE = "query_log"
QUERY_FILE_TABLE = "query_files"
SIGHTING_TABLE = "network_sightings"
YEAR_COLUMN = "_acp_year"
EXTENSION = "_myorg"


class SchemaMismatchError(ValueError):
    """Raised when an expected field is missing from a table or has the wrong type."""


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_TEXT = StringType()

IDENTITY_MAP = MapType(_TEXT, ArrayType(_struct(id=_TEXT, primary=BooleanType())))


def payload_schema(extension: str = EXTENSION) -> StructType:
    """Return the schema of the event fields supplied by the producer."""
    marketing = _struct(
        utmSource=_TEXT, utmMedium=_TEXT, utmCampaign=_TEXT, utmContent=_TEXT
    )
    return _struct(
        _id=_TEXT,
        timestamp=TimestampType(),
        eventType=_TEXT,
        identityMap=IDENTITY_MAP,
        device=_struct(type=_TEXT),
        channel=_struct(typeAtSource=_TEXT),
        web=_struct(webPageDetails=_struct(name=_TEXT), webReferrer=_struct(URL=_TEXT)),
        placeContext=_struct(geo=_struct(countryCode=_TEXT)),
        environment=_struct(browserDetails=_struct(userAgent=_TEXT)),
    ).add(extension, _struct(eventName=_TEXT, marketing=marketing))


def event_schema(extension: str = EXTENSION) -> StructType:
    """Return the event table schema: the payload fields, the partition year and the ingestion timestamp."""
    return (
        payload_schema(extension)
        .add(YEAR_COLUMN, IntegerType())
        .add("ingested_at", TimestampType())
    )


EVENT_SCHEMA = event_schema()
FEED_SCHEMA = _struct(line_id=LongType(), received_at=TimestampType(), payload=_TEXT)
PROFILE_SCHEMA = _struct(
    profile_id=LongType(), updated_at=TimestampType(), identityMap=IDENTITY_MAP
)
QUERY_LOG_SCHEMA = _struct(query_id=LongType(), sql=_TEXT, submitted_at=TimestampType())
QUERY_FILE_SCHEMA = _struct(query_id=LongType(), path=_TEXT, sql=_TEXT)
SIGHTING_SCHEMA = _struct(
    sighting_id=LongType(), ecid=_TEXT, network=_TEXT, seen_at=TimestampType()
)

TABLE_SCHEMAS = {
    EVENT_TABLE: EVENT_SCHEMA,
    FEED_TABLE: FEED_SCHEMA,
    PROFILE_TABLE: PROFILE_SCHEMA,
    INCOMING_PROFILE_TABLE: PROFILE_SCHEMA,
    QUERY_LOG_TABLE: QUERY_LOG_SCHEMA,
    QUERY_FILE_TABLE: QUERY_FILE_SCHEMA,
    SIGHTING_TABLE: SIGHTING_SCHEMA,
}


def check_schema(actual: StructType, expected: StructType) -> None:
    """Raise ``SchemaMismatchError`` if an expected field is missing or has the wrong type. Extra fields are allowed.

    Without this check, reading with an explicit schema silently fills a missing field with nulls.
    """
    mismatches = list(_iter_schema_mismatches(actual, expected, ()))
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))


def _iter_schema_mismatches(
    actual: DataType | None, expected: DataType, path: tuple[str, ...]
) -> Iterator[str]:
    if actual is None:
        yield f"{'.'.join(path)} is missing"
    elif isinstance(actual, NullType):
        # Spark infers NullType for a partition column whose only value is null.
        return
    elif type(actual) is not type(expected):
        yield f"{'.'.join(path)} is {actual.simpleString()}, not {expected.simpleString()}"
    elif isinstance(expected, StructType):
        actual_types = {field.name: field.dataType for field in actual}
        for field in expected:
            yield from _iter_schema_mismatches(
                actual_types.get(field.name), field.dataType, (*path, field.name)
            )
    elif isinstance(expected, ArrayType):
        yield from _iter_schema_mismatches(
            actual.elementType, expected.elementType, (*path, "element")
        )
    elif isinstance(expected, MapType):
        yield from _iter_schema_mismatches(
            actual.keyType, expected.keyType, (*path, "key")
        )
        yield from _iter_schema_mismatches(
            actual.valueType, expected.valueType, (*path, "value")
        )
