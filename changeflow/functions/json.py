"""Column expressions over JSON text: record keys, path extraction and encoding.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BARE_NUMBER = r'^(-?[0-9]+|"-?[0-9]+")$'
_KEY_SCHEMA = "payload STRUCT<id: STRING>, id STRING"


def key_id(key: Column) -> Column:
    """Row id of a record key.

    A bare number (quoted or not) is the id; otherwise `payload.id` of a JSON
    object, otherwise its plain `id`. Anything that is not a whole number, a
    null key and malformed text give null. White space around the text is ignored.
    """
    text = F.regexp_replace(key, r"^\s+|\s+$", "")
    bare = F.when(text.rlike(_BARE_NUMBER), F.regexp_replace(text, '"', "").try_cast("bigint"))
    parsed = F.from_json(F.when(text.startswith("{"), text), _KEY_SCHEMA)
    return F.coalesce(
        bare,
        F.trim(parsed["payload"]["id"]).try_cast("bigint"),
        F.trim(parsed["id"]).try_cast("bigint"),
    )


def decode_keys(records: DataFrame, key: str = "key", name: str = "id") -> DataFrame:
    """Add the decoded row id of each record's key."""
    return records.withColumn(name, key_id(F.col(key)))


def json_path(body: Column, path: str) -> Column:
    """Text at a JSON path: objects and arrays as compact JSON, strings unquoted.

    Null when the path is missing, holds JSON null, or the body is null or malformed.
    """
    return F.get_json_object(body, path)


def extract(df: DataFrame, body: str, paths: list[str]) -> DataFrame:
    """One row per input row and path, with the text found there.

    The paths are expanded with a literal array, so each body is read once per path
    inside one projection; no shuffle and no Python.
    """
    path_col = F.explode(F.array(*[F.lit(p) for p in paths])).alias("path")
    exploded = df.select("*", path_col)
    value = F.coalesce(*[F.when(F.col("path") == p, json_path(F.col(body), p)) for p in paths])
    return exploded.withColumn("extracted", value)


def encode_json(value: Column, pretty: bool = False) -> Column:
    """JSON text of a struct; null fields are written, a null struct stays null."""
    options = {"ignoreNullFields": "false"}
    if pretty:
        options["pretty"] = "true"
    return F.to_json(value, options)
