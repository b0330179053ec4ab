"""Decoding of captured change records into typed changes.

A topic mixes several value forms: change envelopes (with or without the long
`schema` block, with or without the `payload` wrapper), flat rows written by an
older producer, tombstones (null, the text `null`, `{"payload":null}`) and now
and then a truncated text. Every form is read with one `from_json` call against
a schema that covers all of them, and the form is told apart from which fields
came back. Numbers may be quoted, so row fields are read as text and cast.

Decoding is a narrow projection: it needs no shuffle. Repeated deliveries of a
record (same topic, partition and offset) are removed with `distinct_records`
only where a query promises one row per record, ideally after filters and joins
have made the data small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow import schemas
from changeflow.functions.json import key_id

RECORD_KEY = ["topic", "partition", "offset"]

# Value forms, as `parse_values` reports them in `form`.
FORMS = ("schema_envelope", "envelope", "bare_envelope", "flat", "tombstone", "payload_null", "malformed")

_PAYLOAD_NULL = r'"payload"\s*:\s*null'


def topic_name(server: str, database: str, table: str) -> str:
    return f"{server}.{database}.{table}"


def _typed(text_row: Column, table: str, names: list[str] | None = None) -> Column:
    """Cast a row read as text, or its columns `names`, to the table's types; a null row stays null."""
    fields = []
    for name, dtype in schemas.TABLE_COLUMNS[table]:
        if names and name not in names:
            continue
        field = text_row[name]
        if dtype.typeName() != "string":
            field = F.trim(field).try_cast(dtype)
        fields.append(field.alias(name))
    return F.when(text_row.isNotNull(), F.struct(*fields))


def _any_not_null(cols: list[Column]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | c.isNotNull()
    return cond


def parse_values(records: DataFrame, table: str, value: str = "value", before: list[str] | None = None) -> DataFrame:
    """Add `_w`, the value parsed against the wire schema of `table`, and `form`."""
    # In a list with a last element after it, text that follows the first JSON value is an error or one element more.
    values = F.from_json(F.concat(F.lit("["), F.col(value), F.lit(",null]")), T.ArrayType(schemas.wire_schema(table, before)),
                         {"allowSingleQuotes": "false"})
    # The parse sits in a one-element explode: filters on decoded fields cannot be
    # pushed below a generator, so they never copy the parse into the filter and
    # each value is parsed exactly once.
    out = records.select("*", F.explode(F.array(values)).alias("_w")).withColumn("_w", F.when(F.size("_w") == 2, F.col("_w")[0]))
    w = F.col("_w")
    raw = F.col(value)
    is_tombstone = raw.isNull() | (F.trim(raw) == "null")
    is_malformed = w.isNull()
    is_bare = _any_not_null([w["op"], w["source"], w["after"], w["before"]])
    is_flat = _any_not_null([w[c] for c in schemas.columns(table)] + [w[schemas.EVENT_TYPE_FIELD]])
    form = (
        F.when(is_tombstone, "tombstone")
        .when(is_malformed, "malformed")
        .when(w["payload"].isNotNull(), F.when(w["schema"].isNotNull(), "schema_envelope").otherwise("envelope"))
        .when(is_bare, "bare_envelope")
        .when(is_flat, "flat")
        .when(raw.rlike(_PAYLOAD_NULL), "payload_null")
        .otherwise("flat")
    )
    return out.withColumn("form", form)


def _envelope_part(name: str) -> Column:
    """A field of the envelope, wrapped in `payload` or bare."""
    w = F.col("_w")
    return F.when(F.col("form") == "bare_envelope", w[name]).otherwise(w["payload"][name])


def decode_changes(records: DataFrame, table: str, topic: str | None = None, keep: list[str] | None = None,
                   before: list[str] | None = None) -> DataFrame:
    """Typed changes of one table, one row per input record (repeats kept).

    Columns: the record's topic, partition, offset and timestamp; `id` (the key's
    row id), `entity_id` (the key's id, else the row's or before image's id),
    `form`, `op`, `event_type`, `ts_ms`, `file`, `pos`, `row_no`, `snapshot`,
    `before`, `row`, plus the source's `version`, `db`, `source_table` and
    `source_ms` (capture time at the database), and any input columns named in
    `keep`. `before`, when given, names the only columns that before images are parsed
    for, `id` among them. Malformed values are kept with form 'malformed' and a null row;
    callers set them aside with `good_changes`.
    """
    if topic is not None:
        records = records.where(F.col("topic") == topic)
    parsed = parse_values(records, table, before=before)
    w = F.col("_w")
    form = F.col("form")
    is_env = form.isin("schema_envelope", "envelope", "bare_envelope")
    source = _envelope_part("source")
    flat_text = F.struct(*[w[c].alias(c) for c in schemas.columns(table)])
    row = (
        F.when(is_env, _typed(_envelope_part("after"), table))
        .when(form == "flat", _typed(flat_text, table))
    )
    before_image = F.when(is_env, _typed(_envelope_part("before"), table, before))
    flat_delete = (form == "flat") & (w[schemas.EVENT_TYPE_FIELD] == "DELETE")
    src_ms = F.coalesce(
        F.trim(source["ts_ms"]).try_cast("bigint"),
        F.trim(source["ts_sec"]).try_cast("bigint") * 1000,
    )
    out = parsed.select(
        "topic", "partition", "offset", "timestamp",
        key_id(F.col("key")).alias("id"),
        form.alias("form"),
        F.when(is_env, _envelope_part("op")).alias("op"),
        F.when(is_env, F.trim(_envelope_part("ts_ms")).try_cast("bigint")).alias("ts_ms"),
        F.when(is_env, source["file"]).alias("file"),
        F.when(is_env, F.trim(source["pos"]).try_cast("bigint")).alias("pos"),
        F.when(is_env, F.trim(source["row"]).try_cast("int")).alias("row_no"),
        F.when(is_env, F.coalesce(F.lower(F.trim(source["snapshot"])).isin("true", "last"), F.lit(False))).alias("snapshot"),
        before_image.alias("before"),
        row.alias("row"),
        F.when(is_env, source["version"]).alias("version"),
        F.when(is_env, source["db"]).alias("db"),
        F.when(is_env, source["table"]).alias("source_table"),
        F.when(is_env, src_ms).alias("source_ms"),
        flat_delete.alias("_flat_delete"),
        *(keep or []),
    )
    out = out.withColumn(
        "event_type",
        F.when(F.col("row").isNull() | F.col("_flat_delete"), "DELETE").otherwise("UPSERT"),
    ).drop("_flat_delete")
    return out.withColumn("entity_id", F.coalesce(F.col("id"), F.col("row.id"), F.col("before.id")))


def good_changes(changes: DataFrame) -> DataFrame:
    """Changes whose value could be decoded (malformed ones are set aside, never deletes)."""
    return changes.where(F.col("form") != "malformed")


def distinct_records(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per record position; repeats of a record are verbatim copies."""
    return df.dropDuplicates(key or RECORD_KEY)


DECODED_COLUMNS = [
    "topic", "partition", "offset", "timestamp", "id", "op", "event_type", "ts_ms",
    "file", "pos", "row_no", "snapshot", "before", "row",
]


def decode_values(records: DataFrame, table: str, topic: str | None = None) -> DataFrame:
    """Decoded changes of one table, one row per distinct record, malformed ones left out."""
    changes = good_changes(decode_changes(records, table, topic))
    return distinct_records(changes.select(*DECODED_COLUMNS))


def unknown_fields(records: DataFrame, table: str, value: str = "value") -> Column:
    """Array of field names in the row images of a value that are not columns of `table`.

    Row images (after, before, or the flat row) are read as maps so that every key
    is seen. `_eventType` is a known field of flat rows.
    """
    maps = (
        "schema STRUCT<type: STRING>, "
        "payload STRUCT<before: MAP<STRING, STRING>, after: MAP<STRING, STRING>, op: STRING, source: STRING>, "
        "before MAP<STRING, STRING>, after MAP<STRING, STRING>, op STRING, source STRING"
    )
    m = F.from_json(F.col(value), maps)
    known = F.array(*[F.lit(c) for c in schemas.columns(table)])
    env_keys = F.array_union(
        F.coalesce(F.map_keys(m["payload"]["after"]), F.map_keys(m["after"]), F.array().cast("array<string>")),
        F.coalesce(F.map_keys(m["payload"]["before"]), F.map_keys(m["before"]), F.array().cast("array<string>")),
    )
    flat_known = F.array_union(known, F.array(F.lit(schemas.EVENT_TYPE_FIELD)))
    flat_keys = F.json_object_keys(F.col(value))
    form = F.col("form")
    return (
        F.when(form.isin("schema_envelope", "envelope", "bare_envelope"), F.array_except(env_keys, known))
        .when(form == "flat", F.array_except(flat_keys, flat_known))
        .otherwise(F.array().cast("array<string>"))
    )


def split_rejects(
    records: DataFrame, table: str, topic: str | None = None, strict: bool = False, on_error: str = "quarantine"
) -> tuple[DataFrame, DataFrame]:
    """Split records into (good decoded changes, rejected raw records with a reason).

    Malformed values are rejected as 'malformed'; with `strict`, values whose row
    images hold a field the table lacks are rejected as 'unknown_field'. With
    `on_error='fail'` the good output raises an error at the first rejected record
    instead, so a job stops rather than reading bad data as deletes.
    """
    if topic is not None:
        records = records.where(F.col("topic") == topic)
    parsed = parse_values(records, table)
    reason = F.when(F.col("form") == "malformed", "malformed")
    if strict:
        reason = reason.when(F.size(unknown_fields(parsed, table)) > 0, "unknown_field")
    tagged = parsed.withColumn("reason", reason)
    bad = distinct_records(
        tagged.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason", "value")
    )
    good_records = tagged.where(F.col("reason").isNull()).select(*schemas.RECORD_COLUMNS)
    if on_error == "fail":
        checked = tagged.withColumn(
            "_check",
            F.when(
                F.col("reason").isNotNull(),
                F.raise_error(F.concat(F.lit("rejected change record: "), F.col("reason"))),
            ),
        ).where(F.col("_check").isNull())
        good_records = checked.select(*schemas.RECORD_COLUMNS)
    good = distinct_records(decode_changes(good_records, table).select(*DECODED_COLUMNS))
    return good, bad


_ID_SCHEMA = (
    "payload STRUCT<before: STRUCT<id: STRING>, after: STRUCT<id: STRING>>, "
    "before STRUCT<id: STRING>, after STRUCT<id: STRING>, id STRING"
)


def row_ids(records: DataFrame, value: str = "value", key: str = "key") -> Column:
    """The largest row id a record names: its key's id and the ids of its row images.

    The value is parsed against a schema of id fields only, so nothing else of the
    record is built; malformed values add nothing.
    """
    ids = F.from_json(F.col(value), _ID_SCHEMA)
    candidates = [
        key_id(F.col(key)),
        F.trim(ids["payload"]["after"]["id"]).try_cast("bigint"),
        F.trim(ids["payload"]["before"]["id"]).try_cast("bigint"),
        F.trim(ids["after"]["id"]).try_cast("bigint"),
        F.trim(ids["before"]["id"]).try_cast("bigint"),
        F.trim(ids["id"]).try_cast("bigint"),
    ]
    return F.greatest(*candidates)
