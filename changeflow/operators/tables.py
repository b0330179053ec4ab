"""Tables kept from changelogs: folding, merging, diffing and version history.

Every operator here is a grouped aggregate or a keyed window over the entity id,
so each shuffles once on that id. `max_by` is a declarative aggregate: Spark
combines it map-side before the shuffle, so a hot id costs one partial row per
input partition rather than one task holding all of its changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow import schemas
from changeflow.sinks.stored import keep, new_work_dir


def _log_order() -> Column:
    """Order of the changes of one id: its records share a partition, offsets rise."""
    return F.struct(F.col("partition"), F.col("offset"))


def latest_table(changes: DataFrame, table: str, key: str = "entity_id", order: Column | None = None) -> DataFrame:
    """Fold a changelog into its current table.

    The last change per id decides; a null row (delete, tombstone or
    `{"payload":null}`) removes the id. A flat row marked DELETE keeps its row
    and so stays. Changes without an id are ignored.
    """
    order = order if order is not None else _log_order()
    last = (
        changes.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.col("row"), order).alias("row"))
    )
    return last.where(F.col("row").isNotNull()).select("row.*").select(*schemas.columns(table))


def apply_changes(table: DataFrame, changes: DataFrame, table_name: str, key: str = "entity_id",
                  order: Column | None = None) -> DataFrame:
    """Merge changes into a table by key: the last change per key replaces or deletes.

    Keys without changes keep their row. Applying the same changes again gives the
    same table, because only the last change per key is used.
    """
    order = order if order is not None else _log_order()
    cols = schemas.columns(table_name)
    last = (
        changes.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("_k"))
        .agg(F.max_by(F.col("row"), order).alias("_new"))
    )
    merged = table.join(last, table["id"] == last["_k"], "full_outer")
    has_change = F.col("_k").isNotNull()
    return (
        merged.where(~has_change | F.col("_new").isNotNull())
        .select(*[F.when(has_change, F.col("_new")[c]).otherwise(table[c]).alias(c) for c in cols])
    )


def column_updates(changes: DataFrame, table: str) -> DataFrame:
    """What an update script set: for each update with a row, the columns `changed` against its before image.

    `changes` needs whole before images; a missing one counts as all null. Text compares exactly. The id is
    what an update is found by, so it is never among the changed columns.
    """
    names = [c for c in schemas.columns(table) if c != "id"]
    changed = F.array_compact(F.array(*[F.when(~F.col("before")[c].eqNullSafe(F.col("row")[c]), F.lit(c)) for c in names]))
    return (changes.where((F.col("op") == "u") & F.col("row").isNotNull() & F.col("entity_id").isNotNull())
            .select("entity_id", "partition", "offset", "row", changed.alias("changed")))


def apply_column_updates(table: DataFrame, updates: DataFrame, table_name: str, order: Column | None = None) -> DataFrame:
    """Set single columns of stored rows, each to the value of the last update that changed it.

    `updates` has `entity_id, row` and the names of the `changed` columns. Other columns and rows keep their
    values, updates of unknown ids do nothing, and the same updates again give the same table. The
    last writers are found map-side, so an id updated very often sends one row per task.
    """
    order = order if order is not None else _log_order()
    names = [c for c in table.columns if c in schemas.columns(table_name) and c != "id"]
    last = updates.groupBy(F.col("entity_id").alias("_k")).agg(
        *[F.max_by(F.struct(F.col("row")[c].alias("value")), F.when(F.array_contains("changed", c), order)).alias(f"_new_{c}") for c in names])
    joined = table.join(last, table["id"] == last["_k"], "left")
    return joined.select(*[F.when(F.col(f"_new_{c}").isNotNull(), F.col(f"_new_{c}")["value"]).otherwise(table[c]).alias(c)
                           if c in names else table[c] for c in table.columns])


def previous_rows(changes: DataFrame, span: int = 10_000) -> DataFrame:
    """Changes with `found`, the row that the id's change before left (null after a delete), and `is_first`.

    A row changed very often must not land in one task, so offsets are cut into spans: within a
    span a window looks back, and each span's last row is handed on over the small table of spans.
    """
    spans = changes.withColumn("_span", F.floor(F.col("offset") / span)).repartition("entity_id", "_span")
    here = Window.partitionBy("entity_id", "_span").orderBy("partition", "offset")
    left = spans.groupBy("entity_id", "_span").agg(F.max_by(F.struct("row"), _log_order()).alias("_left"))
    carried = left.select("entity_id", "_span", F.lag("_left").over(Window.partitionBy("entity_id").orderBy("_span")).alias("_carried"))
    before = F.coalesce("_here", "_carried")
    return (spans.withColumn("_here", F.lag(F.struct("row")).over(here)).join(carried, ["entity_id", "_span"])
            .select(*changes.columns, before["row"].alias("found"), before.isNull().alias("is_first")))


def merge_into_table(changes: DataFrame, target: str, table_name: str, key: str = "entity_id",
                     order: Column | None = None) -> None:
    """Merge changes into a catalog table in place: the last change per key inserts,
    replaces or deletes its row.

    This needs a catalog table that supports row-level changes (for example Delta
    Lake or Apache Iceberg). Only the changed keys are written, and running the
    same changes again leaves the table as it was.
    """
    order = order if order is not None else _log_order()
    cols = schemas.columns(table_name)
    last = (
        changes.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("_k"))
        .agg(F.max_by(F.col("row"), order).alias("_new"))
        .select("_k", (F.col("_new").isNull()).alias("_deleted"),
                *[F.col("_new")[c].alias(c) for c in cols])
    )
    condition = F.expr(f"{target}.id = _k")
    assignments = {c: F.col(c) for c in cols}
    (last.mergeInto(target, condition)
     .whenMatched(F.col("_deleted")).delete()
     .whenMatched().update(assignments)
     .whenNotMatched(~F.col("_deleted")).insert(assignments)
     .merge())


def row_struct(df: DataFrame, table: str) -> Column:
    return F.struct(*[F.col(c) for c in schemas.columns(table)])


def diff_changes(old: DataFrame, new: DataFrame, table: str, key: str = "id") -> DataFrame:
    """Create, update and delete events that turn `old` into `new`.

    Rows compare field by field with nulls equal; ids with equal rows give nothing.
    """
    o = old.select(F.col(key).alias("_k"), row_struct(old, table).alias("before"))
    n = new.select(F.col(key).alias("_k2"), row_struct(new, table).alias("after"))
    joined = o.join(n, o["_k"] == n["_k2"], "full_outer")
    op = (
        F.when(F.col("before").isNull(), "c")
        .when(F.col("after").isNull(), "d")
        .otherwise("u")
    )
    return (
        joined.where(~F.col("before").eqNullSafe(F.col("after")))
        .select(F.coalesce("_k", "_k2").alias("id"), op.alias("op"), "before", "after")
    )


def snapshot_changes(table: DataFrame, table_name: str, file: str, pos: int, ts_ms: int) -> DataFrame:
    """Create events for every row of a table, as a connector's initial snapshot writes them."""
    after = row_struct(table, table_name)
    return table.select(
        F.col("id"),
        F.lit("c").alias("op"),
        F.lit(None).cast(schemas.row_type(table_name)).alias("before"),
        after.alias("after"),
        F.lit(True).alias("snapshot"),
        F.lit(file).alias("file"),
        F.lit(pos).cast("bigint").alias("pos"),
        F.lit(0).alias("row_no"),
        F.lit(ts_ms).cast("bigint").alias("ts_ms"),
    )


def snapshot_as_changes(snapshot: DataFrame) -> DataFrame:
    """Snapshot events in the change layout that `latest_table` folds."""
    return snapshot.select(
        F.col("id").alias("entity_id"),
        F.col("after").alias("row"),
        F.lit(0).alias("partition"),
        F.col("pos").alias("offset"),
    )


def position(prefix: str = "") -> Column:
    """Source position (file, pos, row) as one orderable struct."""
    return F.struct(
        F.col(f"{prefix}file").alias("file"),
        F.col(f"{prefix}pos").alias("pos"),
        F.col(f"{prefix}row_no").alias("row_no"),
    )


def version_history(changes: DataFrame, table: str) -> DataFrame:
    """Every version of each row with the positions where it starts and stops being in force.

    Input: decoded changes with a source position. Records of one id at the same
    position (repeats, retries) make one version, the one with the highest offset.
    The next version's position bounds the interval; the last version is open.

    A row changed very often must not land in one task, so the next position is
    found in two steps: within each (id, log file) by a window, and across files
    from the small table of each (id, file)'s first position. The main branch
    has one shuffle on (id, file); the small branch reads the positions again.
    """
    positioned = changes.where(
        F.col("entity_id").isNotNull() & F.col("file").isNotNull() & F.col("pos").isNotNull()
        & F.col("row_no").isNotNull()
    ).select(F.col("entity_id").alias("id"), "file", "pos", "row_no", "partition", "offset", "row")
    by_file = positioned.repartition("id", "file")
    per_position = by_file.groupBy("id", "file", "pos", "row_no").agg(
        F.max_by(F.col("row"), F.struct("partition", "offset")).alias("row"))
    in_file = Window.partitionBy("id", "file").orderBy("pos", "row_no")
    versions = per_position.select(
        "id", "file", "pos", "row_no", "row",
        F.lead("pos").over(in_file).alias("_next_pos"),
        F.lead("row_no").over(in_file).alias("_next_row_no"),
    )
    firsts = per_position.groupBy("id", "file").agg(F.min(F.struct("pos", "row_no")).alias("_first"))
    across = Window.partitionBy("id").orderBy("file")
    following = firsts.select(
        "id", "file",
        F.lead("file").over(across).alias("_next_file"),
        F.lead("_first").over(across).alias("_next_first"),
    )
    # Merged, not broadcast: there is a row for every id and file, far more than Spark expects of compressed records.
    joined = versions.join(following.hint("merge"), ["id", "file"], "left")
    same_file = F.col("_next_pos").isNotNull()
    return joined.select(
        "id", "file", "pos", "row_no",
        F.col("row").isNull().alias("is_delete"),
        "row",
        F.when(same_file, F.col("file")).otherwise(F.col("_next_file")).alias("next_file"),
        F.when(same_file, F.col("_next_pos")).otherwise(F.col("_next_first.pos")).alias("next_pos"),
        F.when(same_file, F.col("_next_row_no")).otherwise(F.col("_next_first.row_no")).alias("next_row_no"),
    )


def flat_version_history(history: DataFrame, table: str) -> DataFrame:
    """Version history with the row's columns at top level instead of a `row` struct."""
    data = [F.col("row")[c].alias(c) for c in schemas.columns(table) if c != "id"]
    return history.select("id", "file", "pos", "row_no", "is_delete", *data, "next_file", "next_pos", "next_row_no")


def rekey_table(changes: DataFrame, new_key: str, keep_deleted: bool = False,
                order: Column | None = None) -> DataFrame:
    """Regroup a table by a field of its rows: per new key, the row changed last.

    `order` ranks changes (default: timestamp, partition, offset). Without
    `keep_deleted` only rows still current count, each at its id's last change
    in log order; with it every non-null row counts, so rows of deleted ids
    remain. Both steps are `max_by` aggregates, combined map-side.
    """
    order = order if order is not None else F.struct("timestamp", "partition", "offset")
    if keep_deleted:
        ranked = changes.where(F.col("row").isNotNull()).select(order.alias("_o"), "row")
    else:
        last = changes.where(F.col("entity_id").isNotNull()).groupBy("entity_id").agg(
            F.max_by(F.struct(order.alias("o"), F.col("row")), _log_order()).alias("_l"))
        ranked = last.where(F.col("_l.row").isNotNull()).select(F.col("_l.o").alias("_o"), F.col("_l.row").alias("row"))
    keyed = ranked.where(F.col("row")[new_key].isNotNull())
    return keyed.groupBy(F.col("row")[new_key].alias(new_key)).agg(F.max_by("row", "_o").alias("row"))


def collect_children(parents: DataFrame, children: DataFrame, on: str, fields: list[str],
                     parent_key: str = "id", sort_by: str = "id") -> DataFrame:
    """Each parent with the sorted list of its children; an empty list when it has none.

    Children are aggregated per parent key first (one shuffle on the key, with
    partial lists built map-side) and then joined to the parents, so the join
    moves one row per parent. The list of a parent is one output value, so its
    size bounds the row, as it does in the table this mirrors.
    """
    kids = (
        children.where(F.col(on).isNotNull())
        .groupBy(F.col(on).alias("_pk"))
        .agg(F.sort_array(F.collect_list(F.struct(*[F.col(f) for f in [sort_by] + [x for x in fields if x != sort_by]])))
             .alias("_kids"))
    )
    joined = parents.join(kids, parents[parent_key] == kids["_pk"], "left")
    ordered = F.transform(F.col("_kids"), lambda k: F.struct(*[k[f].alias(f) for f in fields]))
    return joined.select(
        F.col(parent_key),
        F.coalesce(ordered, F.array()).alias("children"),
    )


def compact(records: DataFrame, key: list[str], order: list[str], keep_tombstones: bool = True,
            value: str | None = None) -> DataFrame:
    """Keep the last record per key, as log compaction leaves a topic in the long run."""
    payload = F.struct(*[F.col(c) for c in records.columns])
    last = records.groupBy(*key).agg(F.max_by(payload, F.struct(*[F.col(c) for c in order])).alias("_r"))
    out = last.select("_r.*")
    if not keep_tombstones and value is not None:
        out = out.where(F.col(value).isNotNull())
    return out


def number_rows(df: DataFrame, order: list[str], name: str = "_row_number") -> DataFrame:
    """Number rows from 1 in `order` without a window over the whole table.

    Rows are range-partitioned and sorted on the order columns, each partition
    counts its rows, the counts are summed over the small table of partitions, and
    every row adds its partition's base to its place in the partition. Rows and counts
    have to agree on the partitions, whose bounds Spark samples anew for each plan, so the
    partitioned rows are written once, below `spark.checkpoint.dir`.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).select(
        F.struct("*").alias("_row"), F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono"))
    tagged = keep(ranged, new_work_dir(df.sparkSession, "numbered-rows"))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"))
    return tagged.join(bases, "_part").select(
        "_row.*", (F.col("_base") + F.col("_mono") - F.col("_first") + 1).alias(name))
