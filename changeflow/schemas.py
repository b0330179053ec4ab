"""Table layouts of the rental shop and of the change records that carry them.

Each captured table has a fixed list of columns in database order. Row images
on the wire may quote numbers, so decoding first reads every field as text and
then casts it to the type given here.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Captured tables: column name and Spark type, in database column order.
TABLE_COLUMNS: dict[str, list[tuple[str, T.DataType]]] = {
    "rental": [
        ("id", T.LongType()),
        ("rental_duration", T.IntegerType()),
        ("start_date", T.LongType()),
        ("customer_id", T.LongType()),
        ("movie_id", T.LongType()),
    ],
    "movie": [
        ("id", T.LongType()),
        ("main_actor", T.StringType()),
        ("title", T.StringType()),
        ("year", T.IntegerType()),
    ],
    "customer": [
        ("id", T.LongType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("twitter_handle", T.StringType()),
    ],
}

# Fields read from the connector's `source` block, across connector versions 0.8 to 1.x;
# the parser skips the others.
SOURCE_FIELDS = ["version", "ts_sec", "ts_ms", "file", "pos", "row", "snapshot", "db", "table"]

# Marker field that older flat-row producers add to a row.
EVENT_TYPE_FIELD = "_eventType"

RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]

RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])


def columns(table: str) -> list[str]:
    """Column names of a captured table."""
    return [name for name, _ in TABLE_COLUMNS[table]]


def row_type(table: str, event_type: bool = False) -> T.StructType:
    """Typed row struct of a table, optionally with the `_eventType` marker."""
    fields = [T.StructField(name, dtype) for name, dtype in TABLE_COLUMNS[table]]
    if event_type:
        fields.append(T.StructField(EVENT_TYPE_FIELD, T.StringType()))
    return T.StructType(fields)


def text_row_type(names: list[str]) -> T.StructType:
    """Row struct with the named columns read as text (numbers may be quoted on the wire)."""
    return T.StructType([T.StructField(name, T.StringType()) for name in names])


def source_type() -> T.StructType:
    return T.StructType([T.StructField(name, T.StringType()) for name in SOURCE_FIELDS])


def wire_schema(table: str, before: list[str] | None = None) -> T.StructType:
    """One parse schema that covers every value form of a topic.

    Envelopes nest under `payload` (with or without the `schema` block), bare
    envelopes carry the same fields at the top, and flat rows put the table's
    columns at the top. Only the `type` of the schema block is read, so the long
    block is skipped by the parser rather than copied. Of before images, the columns
    `before` are read (all by default).
    """
    envelope = [
        T.StructField("before", text_row_type(before or columns(table))),
        T.StructField("after", text_row_type(columns(table))),
        T.StructField("source", source_type()),
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.StringType()),
    ]
    flat_names = set(columns(table))
    fields = [
        T.StructField("schema", T.StructType([T.StructField("type", T.StringType())])),
        T.StructField("payload", T.StructType(envelope)),
    ]
    # Bare envelope fields; a table column of the same name would be read as a flat field.
    fields += [f for f in envelope if f.name not in flat_names]
    fields += [T.StructField(name, T.StringType()) for name in columns(table)]
    fields.append(T.StructField(EVENT_TYPE_FIELD, T.StringType()))
    return T.StructType(fields)
