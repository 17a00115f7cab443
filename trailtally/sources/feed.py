"""Parsing and validation of the raw feed, which has one JSON event object per message."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from trailtally.functions.clock import utc_year
from trailtally.schemas import EVENT_SCHEMA, YEAR_COLUMN, payload_schema

LOADED = "loaded"

_ISO_INSTANT = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"


def parse_feed(feed: DataFrame) -> DataFrame:
    """Parse each message into a ``status`` and either its ``event`` or, if it is rejected, its raw ``payload``.

    The status is the first match among ``malformed`` (not exactly one JSON object), ``missing_id``,
    ``bad_timestamp`` (not an ISO 8601 timestamp with a UTC offset) and ``loaded``. Unknown fields are ignored,
    and a field of the wrong type becomes null without affecting other fields.
    """
    events = _with_document(feed, payload_schema()).withColumn(
        "event", _cast_variant_leaves(F.col("document"), payload_schema())
    )
    status = (
        F.when(F.col("event").isNull(), "malformed")
        .when(F.coalesce("event._id", F.lit("")) == "", "missing_id")
        .when(F.col("event.timestamp").isNull(), "bad_timestamp")
        .otherwise(LOADED)
    )
    return events.select(
        "line_id",
        "received_at",
        status.alias("status"),
        F.when(status == LOADED, F.col("event")).alias("event"),
        F.when(status != LOADED, F.col("payload")).alias("payload"),
    )


def select_valid_events(parsed_df: DataFrame) -> DataFrame:
    """Return the valid messages in the event table schema, plus ``line_id``."""
    return (
        parsed_df.filter(F.col("status") == LOADED)
        .select(
            "event.*",
            utc_year("event.timestamp").alias(YEAR_COLUMN),
            F.col("received_at").alias("ingested_at"),
            "line_id",
        )
        .select(*EVENT_SCHEMA.names, "line_id")
    )


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid messages with their raw payload and rejection reason."""
    return parsed_df.filter(F.col("status") != LOADED).select(
        "line_id", "received_at", "payload", F.col("status").alias("reason")
    )


def _with_document(feed: DataFrame, schema: StructType) -> DataFrame:
    """Parse the payload into a ``document`` column with the structure of ``schema`` and variant leaf values.

    Spark's JSON parsers stop at the end of the first value, so they would accept two concatenated messages.
    Parsing ``[payload, checksum]`` and checking that the checksum comes second rules out trailing content.
    """
    checksum = F.xxhash64("payload").cast("string")
    wrapped_payload = F.try_parse_json(
        F.concat(F.lit("["), "payload", F.lit(',"'), checksum, F.lit('"]'))
    )
    is_single_value = F.try_variant_get("pair", "$[1]", "string") == checksum
    document = F.try_variant_get(
        "pair", "$[0]", _with_variant_leaves(schema).simpleString()
    )
    return feed.withColumn("pair", wrapped_payload).withColumn(
        "document", F.when(is_single_value, document)
    )


def _with_variant_leaves(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _with_variant_leaves(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, MapType):
        return MapType(data_type.keyType, _with_variant_leaves(data_type.valueType))
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_variant_leaves(data_type.elementType))
    return VariantType()


def _cast_variant_leaves(value: Column, data_type: DataType) -> Column:
    """Strictly cast each variant leaf to its target type. A plain cast would coerce numbers and objects to strings."""
    if isinstance(data_type, StructType):
        field_cols = [
            _cast_variant_leaves(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*field_cols))
    if isinstance(data_type, MapType):
        return F.transform_values(
            value,
            lambda _, map_value: _cast_variant_leaves(map_value, data_type.valueType),
        )
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _cast_variant_leaves(element, data_type.elementType)
        )
    if isinstance(data_type, TimestampType):
        timestamp_str = _cast_variant_leaves(value, StringType())
        return F.when(
            timestamp_str.rlike(_ISO_INSTANT), timestamp_str.try_cast(data_type)
        )
    return F.when(
        F.schema_of_variant(value) == data_type.simpleString().upper(),
        value.try_cast(data_type),
    )
