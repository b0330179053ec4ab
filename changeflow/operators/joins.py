"""Joins of change events to dimension tables.

All joins are equi-joins on one id. Those of decoded events to their dimensions
sort and merge: Spark estimates decoded records from their compressed files, many
times too small, so it would collect whole tables in the driver to broadcast
them. Adaptive execution splits skewed partitions of the event side (one movie
may appear in a tenth of all rentals) across several tasks.

The as-of join does not sort each key's events in a window: it turns the
dimension's changelog into validity intervals (from a version's position up to
the next one's) and joins events to the interval that holds their position.
That is an equi-join on the id with a range test, so a hot id is split by the
skew handling like any other join instead of landing in one window task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow import schemas


def keyed(table: DataFrame, name: str, key: str = "id") -> DataFrame:
    """A table as (`_k_<name>`, struct of its columns named `name`)."""
    return table.select(F.col(key).alias(f"_k_{name}"), F.struct(*[F.col(c) for c in table.columns]).alias(name))


def enrich(events: DataFrame, table: DataFrame, on: str, name: str, how: str = "inner") -> DataFrame:
    """Join each event to the current row with id `on`; inner drops misses, left keeps them."""
    dim = keyed(table, name).hint("merge")
    return events.join(dim, events[on] == dim[f"_k_{name}"], how).drop(f"_k_{name}")


def _in_force(event_pos: Column, h: DataFrame, prefix: str) -> Column:
    start = F.struct(h[f"{prefix}file"], h[f"{prefix}pos"], h[f"{prefix}row_no"])
    stop = F.struct(h[f"{prefix}next_file"], h[f"{prefix}next_pos"], h[f"{prefix}next_row_no"])
    return (start <= event_pos) & (h[f"{prefix}next_file"].isNull() | (event_pos < stop))


def enrich_as_of(events: DataFrame, history: DataFrame, on: str, name: str, how: str = "inner",
                 event_pos: Column | None = None, keep_position: bool = False) -> DataFrame:
    """Join each event to the dimension version in force at its source position.

    `history` is `tables.version_history` output. The version in force is the last
    one at or before the event's position; a version at the same position counts
    as earlier. With `how='inner'` an event whose version is a delete, or that has
    none, is dropped; with `how='left'` it is kept with a null `name`. The chosen
    version's position is kept as `<name>_file`, `<name>_pos`, `<name>_row_no` when
    `keep_position` is set, and whether a version was found as `<name>_found`,
    whether it is a delete as `<name>_deleted`.
    """
    if event_pos is None:
        event_pos = F.struct(events["file"], events["pos"], events["row_no"])
    p = f"_ver_{name}_"
    h = history.select(
        F.col("id").alias(f"{p}id"),
        *[F.col(c).alias(f"{p}{c}") for c in ("file", "pos", "row_no", "next_file", "next_pos", "next_row_no")],
        F.col("is_delete").alias(f"{p}is_delete"),
        F.col("row").alias(f"{p}row"),
    ).hint("merge")
    cond = (events[on] == h[f"{p}id"]) & _in_force(event_pos, h, p)
    joined = events.join(h, cond, "left" if how == "left" else "inner")
    if how != "left":
        joined = joined.where(~F.col(f"{p}is_delete"))
    extra = []
    if keep_position:
        live = ~F.coalesce(F.col(f"{p}is_delete"), F.lit(True))
        extra = [
            F.when(live, F.col(f"{p}file")).alias(f"{name}_file"),
            F.when(live, F.col(f"{p}pos")).alias(f"{name}_pos"),
            F.when(live, F.col(f"{p}row_no")).alias(f"{name}_row_no"),
        ]
    return joined.select(
        *events.columns,
        F.when(~F.col(f"{p}is_delete"), F.col(f"{p}row")).alias(name),
        F.col(f"{p}id").isNotNull().alias(f"{name}_found"),
        F.coalesce(F.col(f"{p}is_delete"), F.lit(False)).alias(f"{name}_deleted"),
        *extra,
    )


def enrich_from_db(events: DataFrame, spark, url: str, table: str, on: str, name: str,
                   properties: dict[str, str] | None = None, key: str = "id", partition_by: str | None = None,
                   num_partitions: int = 8) -> DataFrame:
    """Left-join events to a database table read over JDBC; a missing row keeps the event.

    The table is read once per call as a set (split across tasks by
    `partition_by` when given) instead of one lookup per event; called from
    `foreachBatch`, each batch sees the database as it is then.
    """
    from changeflow.sources.records import read_table

    rows = read_table(spark, url, table, partition_by, num_partitions, properties)
    return enrich(events, rows, on, name, how="left") if key == "id" else enrich(
        events, rows.withColumnRenamed(key, "id"), on, name, how="left")


def enrich_or_tombstone(events: DataFrame, table: DataFrame, on: str, name: str, key: str, event_row: str,
                        value_name: str = "value") -> DataFrame:
    """Left join that keeps misses; a DELETE event keeps its key and gets a null value."""
    joined = enrich(events, table, on, name, how="left")
    value = F.when(
        F.col("event_type") != "DELETE",
        F.struct(F.col(event_row).alias(event_row), F.col(name).alias(name)),
    )
    return joined.select(*[c for c in events.columns if c not in (event_row,)], F.col(key).alias("key"),
                         value.alias(value_name))


def check_references(df: DataFrame, refs: dict[str, DataFrame]) -> DataFrame:
    """Flag whether each reference column names an existing id, plus `ok` for all of them.

    Each reference table is reduced to its distinct ids and left-joined, so a
    request keeps exactly one row; a null id is never found.
    """
    out = df
    oks = []
    for col_name, table in refs.items():
        flag = f"{col_name}_ok"
        ids = table.select(F.col("id").alias(f"_ref_{col_name}")).distinct().withColumn(f"_hit_{col_name}", F.lit(True))
        out = out.join(ids, out[col_name] == ids[f"_ref_{col_name}"], "left")
        out = out.withColumn(flag, F.coalesce(F.col(f"_hit_{col_name}"), F.lit(False))).drop(
            f"_ref_{col_name}", f"_hit_{col_name}")
        oks.append(F.col(flag))
    ok = F.lit(True)
    for c in oks:
        ok = ok & c
    return out.withColumn("ok", ok)


def split_references(df: DataFrame, refs: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """(good, bad): rows whose references all exist, and the others."""
    checked = check_references(df, refs)
    return checked.where(F.col("ok")), checked.where(~F.col("ok"))


def lookup(table: DataFrame, ids: DataFrame, key: str = "id", id_col: str = "id") -> DataFrame:
    """Rows of `table` whose key is among `ids`, each once however often it is asked for."""
    wanted = ids.select(F.col(id_col).alias("_want")).where(F.col("_want").isNotNull())
    return table.join(wanted, table[key] == wanted["_want"], "left_semi")


def resolve_unique(requests: DataFrame, table: DataFrame, on: str, field: str, key: str = "id",
                   collation: str = "UTF8_LCASE_RTRIM") -> DataFrame:
    """Resolve a name to one row of `table`, comparing under a collation.

    The default collation ignores case and trailing spaces, as the shop database's
    default collation does. The table is first reduced to one row per name with
    its match count and one id, so a name shared by many rows never multiplies the
    requests. Adds `matches`, `match_id` (the id when exactly one row matches) and
    `error` (more than one).
    """
    names = (
        table.where(F.col(field).isNotNull())
        .groupBy(F.collate(F.col(field), collation).alias("_name"))
        .agg(F.count(F.lit(1)).alias("_n"), F.min(key).alias("_id"))
    )
    probe = requests.withColumn("_probe", F.collate(F.col(on), collation))
    joined = probe.join(names, probe["_probe"] == names["_name"], "left")
    matches = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return joined.select(
        *requests.columns,
        matches.alias("matches"),
        F.when(matches == 1, F.col("_id")).alias("match_id"),
        (matches > 1).alias("error"),
    )


def history(children: DataFrame, owners: DataFrame, on: str, parents: dict[str, tuple[DataFrame, str]],
            owner_ids: list[int] | None = None) -> DataFrame:
    """Children of the given owners that exist, with each parent row attached (left joins)."""
    out = children
    if owner_ids:
        out = out.where(F.col(on).isin(owner_ids))
    out = out.join(owners.select(F.col("id").alias("_owner")), F.col(on) == F.col("_owner"), "left_semi")
    for name, (table, col_name) in parents.items():
        out = enrich(out, table, col_name, name, how="left")
    return out


def random_index(identity: Column, seed: int, bound: Column | int) -> Column:
    """Repeatable uniform pick in [0, bound): first 8 hex digits of md5(seed:identity) mod bound."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), identity))
    number = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    bound_col = bound if isinstance(bound, Column) else F.lit(bound)
    return F.pmod(number, bound_col.cast("bigint")).cast("int")


def attach_random(events: DataFrame, catalog: DataFrame, identity: str, seed: int = 0,
                  bound: int | None = None, position: str = "position") -> DataFrame:
    """Attach one catalogue row to each event, chosen uniformly with replacement by a seed.

    The index comes from a hash of the seed and the event's identity, so a rerun
    picks the same rows. Without a bound the catalogue's row count is used (one
    scalar action). The catalogue is the small side of an equi-join on its
    position, which adaptive execution broadcasts when it proves small.
    """
    if bound is None:
        bound = catalog.count()
    picked = events.withColumn("index", random_index(F.col(identity), seed, max(int(bound), 1)))
    return picked.join(catalog, picked["index"] == catalog[position], "left")


def struct_with_marker(col: Column, table: str, marker: str = "UPSERT") -> Column:
    """Row struct of a table followed by the `_eventType` marker."""
    return F.struct(*[col[c].alias(c) for c in schemas.columns(table)], F.lit(marker).alias(schemas.EVENT_TYPE_FIELD))
