"""The shop's table jobs: current tables, versions, lookups, listings and new rentals.

All of them start from the current tables folded from the change records
(`ShopFeeds.current`) or from the decoded changes themselves, and are plain
joins and grouped aggregates over those tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow import schemas
from changeflow.functions.time import utc_day
from changeflow.operators import decode, joins, tables
from changeflow.plans.rentals import ShopFeeds
from changeflow.sinks import stored

ROW_COLLATION = "UTF8_LCASE_RTRIM"


def fold_table(feeds: ShopFeeds, table: str) -> DataFrame:
    """Current table of one captured table: last change per id, deletes removed."""
    return feeds.current(table)


def snapshot(feeds: ShopFeeds, table: str = "movie", file: str = "mysql-bin.000001", pos: int = 4,
             ts_ms: int = 0) -> DataFrame:
    """Create events for the current table, as an initial connector snapshot writes them."""
    return tables.snapshot_changes(feeds.current(table), table, file, pos, ts_ms)


def _before_cut(changes: DataFrame, cut: tuple[str, int, int]) -> DataFrame:
    pos = F.struct(F.col("file"), F.col("pos"), F.col("row_no"))
    bound = F.struct(F.lit(cut[0]), F.lit(cut[1]).cast("bigint"), F.lit(cut[2]).cast("int"))
    return changes.where(F.col("file").isNotNull() & F.col("pos").isNotNull() & F.col("row_no").isNotNull()
                         & (pos <= bound))


def diff_versions(feeds: ShopFeeds, table: str = "movie",
                  cut_old: tuple[str, int, int] = ("mysql-bin.000020", 0, 0),
                  cut_new: tuple[str, int, int] = ("mysql-bin.000045", 0, 0)) -> DataFrame:
    """Events between the table as of two source positions, at most one per id."""
    changes = feeds.changes(table)
    old = tables.latest_table(_before_cut(changes, cut_old), table)
    new = tables.latest_table(_before_cut(changes, cut_new), table)
    return tables.diff_changes(old, new, table)


def table_and_changes(feeds: ShopFeeds, table: str = "movie",
                      cut: str = "2026-03-01 00:00:00") -> tuple[DataFrame, DataFrame]:
    """The table as its changes before `cut` left it, and the changes received from `cut` on, with whole before images."""
    changes = feeds.changes(table, whole_before=True)
    cut_ts = F.to_timestamp(F.lit(cut))
    before = tables.latest_table(changes.where(F.col("timestamp") < cut_ts), table)
    return before, changes.where(F.col("timestamp") >= cut_ts)


def script_updates(feeds: ShopFeeds, since: str, until: str, table: str = "movie") -> DataFrame:
    """What updates received from `since` to before `until` did to each column of each row, and whether it still stands.

    One row per `id` and `field` whose value before the first of them differs from that after the last.
    `status` is 'deleted' when the row is gone, 'overwritten' when the field has changed since, else 'undone',
    as `undo_updates` then sets it back. Values are given as text.
    """
    first, last = (F.struct("partition", "offset"),) * 2
    updates = (feeds.changes(table, whole_before=True)
               .where((F.col("op") == "u") & F.col("before").isNotNull() & F.col("row").isNotNull() & F.col("entity_id").isNotNull()
                      & (F.col("timestamp") >= F.to_timestamp(F.lit(since))) & (F.col("timestamp") < F.to_timestamp(F.lit(until))))
               .groupBy(F.col("entity_id").alias("_k")).agg(F.min_by("before", first).alias("old"), F.max_by("row", last).alias("new")))
    current = feeds.current(table)
    joined = updates.join(current, updates["_k"] == current["id"], "left")
    fields = [F.struct(F.lit(c).alias("field"), F.col("old")[c].cast("string").alias("old_value"), F.col("new")[c].cast("string").alias("new_value"),
                       F.when(F.col("id").isNull(), "deleted").when(~F.col(c).eqNullSafe(F.col("new")[c]), "overwritten").otherwise("undone")
                       .alias("status")) for c in schemas.columns(table) if c != "id"]
    return (joined.select(F.col("_k").alias("id"), F.explode(F.array(*fields)).alias("f")).select("id", "f.*")
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def undo_updates(table: DataFrame, undone: DataFrame, name: str = "movie") -> DataFrame:
    """`table` with every field that `script_updates` reports as undone set back to its old value."""
    types = dict(schemas.TABLE_COLUMNS[name])
    values = undone.where(F.col("status") == "undone").groupBy(F.col("id").alias("entity_id")).agg(
        F.collect_set("field").alias("changed"), F.map_from_entries(F.collect_set(F.struct("field", "old_value"))).alias("old"))
    row = F.struct(*[F.col("old")[c].cast(types[c]).alias(c) for c in schemas.columns(name) if c != "id"])
    return tables.apply_column_updates(table, values.select("entity_id", "changed", row.alias("row")), name, order=F.lit(1))


def rekey_rentals(feeds: ShopFeeds, new_key: str = "customer_id", keep_deleted: bool = False) -> DataFrame:
    """Per value of `new_key`, the rental row changed most recently.

    Changes are ordered by (timestamp, partition, offset). Without `keep_deleted`
    only current rentals count, each at its last change.
    """
    out = tables.rekey_table(feeds.changes("rental"), new_key, keep_deleted)
    return out.withColumnRenamed("row", "rental")


def version_history(feeds: ShopFeeds, table: str = "movie") -> DataFrame:
    """Every version of each row with the positions where it starts and stops being in force."""
    return tables.flat_version_history(feeds.history(table), table)


def rentals_per_customer(feeds: ShopFeeds) -> DataFrame:
    """Each current customer with its current rentals sorted by id (empty list when none)."""
    customers = feeds.current("customer")
    rentals = feeds.current("rental")
    out = tables.collect_children(customers, rentals, "customer_id",
                                  ["id", "rental_duration", "start_date", "movie_id"])
    return out.select(F.col("id").alias("customer_id"), F.col("children").alias("rentals"))


def _sort_key(df: DataFrame, column: str) -> Column:
    col = F.col(column)
    if isinstance(df.schema[column].dataType, T.StringType):
        col = F.collate(col, ROW_COLLATION)
    return col


def _deep_rows(table: DataFrame, keys: list[Column], start: int, size: int) -> DataFrame:
    """Rows `start` to `start + size` in the order of `keys`, read from the few sorted ranges that hold them.

    The table is written once, split into ranges of the order. The row counts of the ranges, one number
    for each, then tell which of them to read.
    """
    ranges = stored.keep(table.repartitionByRange(*keys).withColumn("_range", F.spark_partition_id()),
                         f"{stored.new_work_dir(table.sparkSession, 'sorted-ranges')}/rows", split_by="_range")
    before, skipped, wanted = 0, 0, []
    for part, count in sorted(ranges.groupBy("_range").count().collect()):
        if before + count <= start:
            skipped = before + count
        elif before < start + size:
            wanted.append(part)
        before += count
    return ranges.where(F.col("_range").isin(wanted)).drop("_range").orderBy(*keys).offset(start - skipped).limit(size)


def page(feeds: ShopFeeds, sort: list[tuple[str, bool]] | None = None, number: int = 0, size: int = 20,
         table: str = "movie", deep: int = 10_000) -> DataFrame:
    """One page of a current table sorted by the given fields, then by id, with totals.

    Text sorts ignoring case and trailing spaces. A page among the first `deep` rows is
    taken with a sorted offset and limit, which Spark runs as a per-partition top-k and a
    merge; for later pages only the sorted ranges that hold them are read. So no task sorts
    the whole table; the rank inside the page is numbered on the page's few rows. The row
    count is one scalar aggregate.
    """
    sort = sort or [("title", True)]
    current = feeds.current(table)
    keys = []
    for name, ascending in sort:
        key = _sort_key(current, name)
        keys.append(key.asc_nulls_first() if ascending else key.desc_nulls_last())
    keys.append(F.col("id").asc())
    start = number * size
    rows = current.orderBy(*keys).offset(start).limit(size) if start + size <= deep else _deep_rows(current, keys, start, size)
    total = current.count()
    pages = -(-total // size) if size > 0 else 0
    in_page = Window.orderBy(*keys)
    return rows.select(
        *schemas.columns(table),
        (F.row_number().over(in_page) + F.lit(number * size)).cast("bigint").alias("rank"),
        F.lit(total).cast("bigint").alias("total_rows"),
        F.lit(pages).cast("int").alias("total_pages"),
    )


def orphan_references(feeds: ShopFeeds) -> DataFrame:
    """Current rentals whose movie or customer is not current, deleted or never seen."""
    rentals = feeds.current("rental")
    out = rentals
    for table, column, state in (("movie", "movie_id", "movie_state"), ("customer", "customer_id", "customer_state")):
        current_ids = feeds.current(table).select(F.col("id").alias(f"_cur_{table}"))
        seen_ids = (feeds.changes(table).where(F.col("entity_id").isNotNull())
                    .select(F.col("entity_id").alias(f"_seen_{table}")).distinct())
        out = out.join(current_ids, out[column] == current_ids[f"_cur_{table}"], "left")
        out = out.join(seen_ids, out[column] == seen_ids[f"_seen_{table}"], "left")
        out = out.withColumn(
            state,
            F.when(F.col(f"_cur_{table}").isNotNull(), "current")
            .when(F.col(f"_seen_{table}").isNotNull(), "deleted")
            .otherwise("never"),
        ).drop(f"_cur_{table}", f"_seen_{table}")
    return out.where((F.col("movie_state") != "current") | (F.col("customer_state") != "current")).select(
        F.col("id").alias("rental_id"), "movie_id", "customer_id", "movie_state", "customer_state")


def _rental_plain(col: Column) -> Column:
    return F.struct(*[col[c].alias(c) for c in schemas.columns("rental")])


def keep_tombstones(feeds: ShopFeeds) -> DataFrame:
    """Every distinct rental record left-joined to its current movie; deletes get a null value."""
    changes = decode.distinct_records(feeds.changes("rental"), ["partition", "offset"])
    events = changes.select("partition", "offset", "event_type", "row", F.col("entity_id").alias("_key"),
                            F.col("row.movie_id").alias("_movie_id"))
    joined = joins.enrich(events, feeds.current("movie"), "_movie_id", "movie", how="left")
    value = F.when(F.col("event_type") != "DELETE",
                   F.struct(_rental_plain(F.col("row")).alias("rental"), F.col("movie").alias("movie")))
    return joined.select("partition", "offset", F.col("_key").alias("key"), value.alias("value"))


def movie_as_of(feeds: ShopFeeds, how: str = "inner") -> DataFrame:
    """Each positioned rental record with the movie version in force at its position."""
    events = feeds.changes("rental").where(
        F.col("row").isNotNull() & F.col("file").isNotNull() & F.col("pos").isNotNull() & F.col("row_no").isNotNull()
    ).select("partition", "offset", "file", "pos", "row_no", "row", F.col("row.movie_id").alias("_movie_id"))
    events = decode.distinct_records(events, ["partition", "offset"])
    joined = joins.enrich_as_of(events, feeds.history("movie"), "_movie_id", "movie", how=how, keep_position=True)
    return joined.select("partition", "offset", _rental_plain(F.col("row")).alias("rental"), "movie",
                         "movie_file", "movie_pos", "movie_row_no")


def movie_latest(feeds: ShopFeeds) -> DataFrame:
    """Each rental record with a row joined to its current movie; misses are dropped."""
    events = feeds.changes("rental").where(F.col("row").isNotNull()).select(
        "partition", "offset", "row", F.col("row.movie_id").alias("_movie_id"))
    joined = joins.enrich(events, feeds.current("movie"), "_movie_id", "movie")
    out = joined.select("partition", "offset", _rental_plain(F.col("row")).alias("rental"), "movie")
    return decode.distinct_records(out, ["partition", "offset"])


def movies_by_id(feeds: ShopFeeds, ids: DataFrame, id_col: str = "movie_id") -> DataFrame:
    """Current movies whose id is requested, each once."""
    return joins.lookup(feeds.current("movie"), ids, id_col=id_col)


def rental_history(feeds: ShopFeeds, customers: list[int] | None = None) -> DataFrame:
    """Current rentals of the given customers (all when empty) with movie and customer."""
    rentals = feeds.current("rental")
    owners = feeds.current("customer")
    listed = joins.history(
        rentals, owners, "customer_id",
        {"movie": (feeds.current("movie"), "movie_id"), "customer": (owners, "customer_id")},
        owner_ids=customers,
    )
    return listed.select(F.col("id").alias("rental_id"), "customer_id", "movie_id", "start_date",
                         "rental_duration", "movie", "customer")


def display_labels(feeds: ShopFeeds) -> DataFrame:
    """The 'Rented on' line, poster path and customer's full name of each current rental.

    Dates are formatted from the UTC day of the epoch milliseconds, so the label
    does not depend on the session time zone.
    """
    rentals = feeds.current("rental")
    with_movie = joins.enrich(rentals, feeds.current("movie"), "movie_id", "movie", how="left")
    full = joins.enrich(with_movie, feeds.current("customer"), "customer_id", "customer", how="left")
    day = utc_day(F.col("start_date"))
    label = F.concat(F.lit("Rented on "), F.date_format(day, "dd-MMM-yyyy"), F.lit(" for "),
                     F.col("rental_duration").cast("string"), F.lit("days"))
    poster = F.concat(F.lit("/"), F.col("movie.title"), F.lit(".jpg"))
    name = F.concat(F.col("customer.first_name"), F.lit(" "), F.col("customer.last_name"))
    return full.select(F.col("id").alias("rental_id"), label.alias("label"), poster.alias("poster"),
                       name.alias("full_name"))


def resolve_logins(feeds: ShopFeeds, requests: DataFrame) -> DataFrame:
    """Web requests with the customer their login names, by first name under the shop's collation."""
    web = requests.where(F.col("channel") == "web").select("request_id", "login")
    resolved = joins.resolve_unique(web, feeds.current("customer"), "login", "first_name", collation=ROW_COLLATION)
    return resolved.select("request_id", "login", "matches", F.col("match_id").alias("customer_id"), "error")


def check_requests(feeds: ShopFeeds, requests: DataFrame) -> DataFrame:
    """REST requests flagged by whether their movie and customer exist."""
    rest = requests.where(F.col("channel") == "rest").select("request_id", "movie_id", "customer_id")
    checked = joins.check_references(rest, {"movie_id": feeds.current("movie"),
                                            "customer_id": feeds.current("customer")})
    return checked.select("request_id", "movie_id_ok", "customer_id_ok", "ok").withColumnRenamed(
        "movie_id_ok", "movie_ok").withColumnRenamed("customer_id_ok", "customer_ok")


def accept_requests(feeds: ShopFeeds, requests: DataFrame, web_duration: int = 7, rented: DataFrame | None = None,
                    customers: DataFrame | None = None, movies: DataFrame | None = None) -> DataFrame:
    """Validate rental requests and give accepted ones new rental ids.

    Web requests find their customer by login; REST requests name it. A request is
    rejected for an unknown customer, an ambiguous login or an unknown movie, in
    that order. Accepted web requests start when received and last `web_duration`
    days; REST requests keep their own values. New ids are consecutive from the
    highest rental id in the records and in the stored rentals `rented`, numbered in
    request id order without a single-task window (see `tables.number_rows`). The current
    tables are folded from the records unless given.
    """
    customers = customers if customers is not None else feeds.current("customer")
    movies = movies if movies is not None else feeds.current("movie")
    logins = joins.resolve_unique(requests, customers, "login", "first_name", collation=ROW_COLLATION)
    cust_ids = customers.select(F.col("id").alias("_cust"))
    movie_ids = movies.select(F.col("id").alias("_movie"))
    checked = logins.join(cust_ids, logins["customer_id"] == cust_ids["_cust"], "left")
    checked = checked.join(movie_ids, checked["movie_id"] == movie_ids["_movie"], "left")
    is_web = F.col("channel") == "web"
    found = F.when(is_web, F.col("match_id")).otherwise(F.col("_cust"))
    reason = (
        F.when(found.isNull() & ~(is_web & F.col("error")), "unknown_customer")
        .when(is_web & F.col("error"), "ambiguous_customer")
        .when(F.col("_movie").isNull(), "unknown_movie")
    )
    decided = checked.select(
        "request_id", "channel", "received_at", "movie_id",
        reason.alias("reason"),
        F.coalesce(found, F.col("customer_id")).alias("customer_id"),
        "start_date", "rental_duration",
    )
    accepted = F.col("reason").isNull()
    decided = decided.select(
        "request_id",
        F.when(accepted, "accepted").otherwise("rejected").alias("status"),
        "reason", "customer_id", "movie_id",
        F.when(accepted & (F.col("channel") == "web"), F.col("received_at")).otherwise(F.col("start_date"))
        .alias("start_date"),
        F.when(accepted & (F.col("channel") == "web"), F.lit(web_duration)).otherwise(F.col("rental_duration"))
        .cast("int").alias("rental_duration"),
    )
    records = feeds.records("rental")
    taken = records.select(decode.row_ids(records).alias("i"))
    if rented is not None:
        taken = taken.unionByName(rented.select(F.col("id").alias("i")))
    base = int(taken.agg(F.max("i")).first()[0] or 0)
    numbered = tables.number_rows(decided.where(F.col("status") == "accepted"), ["request_id"])
    with_ids = numbered.select("request_id", (F.lit(base) + F.col("_row_number")).alias("rental_id"))
    out = decided.join(with_ids, "request_id", "left")
    return out.select("request_id", "status", "reason", "rental_id", "customer_id", "movie_id",
                      "start_date", "rental_duration")


def deleted_customers(feeds: ShopFeeds) -> DataFrame:
    """Ids of customers that have records but no current row."""
    seen = feeds.changes("customer").where(F.col("entity_id").isNotNull()).select(F.col("entity_id").alias("customer_id")).distinct()
    return seen.join(feeds.current("customer").select(F.col("id").alias("customer_id")), "customer_id", "left_anti")


def rental_columns() -> list[Column]:
    """The columns of the rental table, taken from an accepted request."""
    return [F.col("rental_id").alias("id"), F.col("rental_duration"), F.unix_millis("start_date").alias("start_date"),
            F.col("customer_id"), F.col("movie_id")]


def accepted_rentals(decisions: DataFrame) -> DataFrame:
    """Accepted requests as new rental rows, ready to append to the rental table."""
    return decisions.where(F.col("status") == "accepted").select(*rental_columns())


def append_rows(rows: DataFrame, path: str) -> None:
    """Append new rows to a stored table."""
    rows.write.mode("append").parquet(path)
