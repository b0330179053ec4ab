"""Row-level transforms of change events and messages.

Each is a projection or filter over built-in expressions: no shuffle, and
whole-stage code generation covers them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow import schemas


def drop_deletes(df: DataFrame, row: str = "row") -> DataFrame:
    """Keep creates and updates: changes whose row is not null."""
    return df.where(F.col(row).isNotNull())


def rekey(df: DataFrame, key: Column, name: str = "key") -> DataFrame:
    """Replace the record key by a field of the value; rows stay where they are."""
    return df.withColumn(name, key)


def match(df: DataFrame, field: str, value) -> DataFrame:
    """Rows whose (nested) field equals `value` exactly; a null field never matches."""
    return df.where(F.col(field) == F.lit(value))


def route(df: DataFrame, branches: list[tuple[str, Column]], otherwise: str, name: str = "route") -> DataFrame:
    """Name the first branch whose condition holds for each row, else `otherwise`."""
    expr = None
    for branch, cond in branches:
        test = F.coalesce(cond, F.lit(False))
        expr = F.when(test, branch) if expr is None else expr.when(test, branch)
    expr = F.lit(otherwise) if expr is None else expr.otherwise(otherwise)
    return df.withColumn(name, expr)


def nest(df: DataFrame, parts: dict[str, tuple[Column, str]]) -> DataFrame:
    """Build nested parts, each a table row followed by the `_eventType` marker."""
    cols = []
    for name, (col, table) in parts.items():
        cols.append(F.struct(*[col[c].alias(c) for c in schemas.columns(table)],
                             F.lit("UPSERT").alias(schemas.EVENT_TYPE_FIELD)).alias(name))
    return df.select(*cols)


def embed(df: DataFrame, base: str, parts: list[str]) -> DataFrame:
    """Fields of `base` at top level with the other parts nested beside them."""
    return df.select(f"{base}.*", *parts)


def rewrite_headers(df: DataFrame, remove: str, add: dict[str, str], headers: str = "headers") -> DataFrame:
    """Drop headers whose name matches the `remove` pattern, then set the given headers."""
    kept = F.map_filter(F.col(headers), lambda k, _: ~k.rlike(remove))
    if not add:
        return df.withColumn(headers, kept)
    added = F.create_map(*[x for k, v in add.items() for x in (F.lit(k), F.lit(v))])
    without_added = F.map_filter(kept, lambda k, _: ~k.isin(list(add)))
    return df.withColumn(headers, F.map_concat(without_added, added))


def auto_reply(df: DataFrame, chat: str, text: str) -> DataFrame:
    """A fixed answer to each inbound message, addressed to its chat."""
    return df.select(F.col(chat).alias("chat_id"), F.lit(text).alias("text"))
