"""The rental shop's enrichment: rental changes joined to their movie and customer.

Three captured tables (`customer`, `movie`, `rental`) arrive as change records
on topics `<server>.<database>.<table>`. The enrichment keeps each rental change
whose movie has a target actor, joins it to that movie and to the rental's
customer, and keys the result by customer id. Two readings of "its movie" exist:

* latest: the current movie and customer, as a replay that loads the tables
  first sees them;
* as of: the versions in force at the rental's source position (file, pos, row),
  as a live run sees them.

Plans are declarative; Catalyst prunes the JSON parse to the fields used and
adaptive execution picks broadcast or shuffle joins from run-time sizes.
The actor filter is applied after the version is chosen, never pushed under the
fold, or an old matching version would come back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow import schemas
from changeflow.functions.json import encode_json
from changeflow.operators import decode, joins, tables
from changeflow.sources.records import read_records

DEFAULT_ACTOR = "Valder Krossmann"
OUTPUT_KEY = ["partition", "offset"]


@dataclass
class ShopFeeds:
    """Record tables of the three captured tables and the naming of their topics."""

    rental: DataFrame
    movie: DataFrame
    customer: DataFrame
    server: str = "shopdb"
    database: str = "inventory"

    @classmethod
    def load(cls, spark: SparkSession, folder: str, server: str = "shopdb", database: str = "inventory") -> "ShopFeeds":
        return cls(
            rental=read_records(spark, folder, "rental"),
            movie=read_records(spark, folder, "movie"),
            customer=read_records(spark, folder, "customer"),
            server=server,
            database=database,
        )

    def records(self, table: str) -> DataFrame:
        return getattr(self, table)

    def topic(self, table: str) -> str:
        return decode.topic_name(self.server, self.database, table)

    def changes(self, table: str, whole_before: bool = False) -> DataFrame:
        """Decoded, well-formed changes of one table's topic (repeats kept), before images cut to their id by default."""
        before = None if whole_before else ["id"]
        return decode.good_changes(decode.decode_changes(self.records(table), table, self.topic(table), before=before))

    def current(self, table: str) -> DataFrame:
        return tables.latest_table(self.changes(table), table)

    def history(self, table: str) -> DataFrame:
        return tables.version_history(self.changes(table), table)


def _marked(col: Column, table: str) -> Column:
    return joins.struct_with_marker(col, table)


def _rental_events(feeds: ShopFeeds) -> DataFrame:
    """Rental changes with a row: creates, updates, snapshot reads and flat rows."""
    return feeds.changes("rental").where(F.col("row").isNotNull()).select(
        "partition", "offset", "file", "pos", "row_no", "row",
        F.col("row.movie_id").alias("_movie_id"), F.col("row.customer_id").alias("_customer_id"),
    )


def _output(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    return df.select(
        *(extra or []),
        "partition", "offset",
        F.col("row.customer_id").alias("customer_id"),
        _marked(F.col("row"), "rental").alias("rental"),
        _marked(F.col("movie"), "movie").alias("movie"),
        _marked(F.col("customer"), "customer").alias("customer"),
    )


def enrich_latest(feeds: ShopFeeds, actor: str = DEFAULT_ACTOR) -> DataFrame:
    """Rental changes whose current movie has `actor`, with that movie and the current customer.

    One row per rental record (a verbatim repeat counts once), keyed by customer id.
    Repeats are removed last, when the actor filter has made the rows few.
    """
    return decode.distinct_records(
        latest_rows(_rental_events(feeds), feeds.current("movie"), feeds.current("customer"), actor), OUTPUT_KEY)


def latest_rows(events: DataFrame, movies: DataFrame, customers: DataFrame, actor: str = DEFAULT_ACTOR,
                extra: list[str] | None = None) -> DataFrame:
    """Current-table enrichment of rental events, with their columns `extra`."""
    matched = joins.enrich(events, movies.where(F.col("main_actor") == actor), "_movie_id", "movie")
    matched = joins.enrich(matched, customers, "_customer_id", "customer")
    return _output(matched, extra)


def _movie_candidates(history: DataFrame, actor: str) -> DataFrame:
    """Version history of the movies that had `actor` in some version.

    The ids are a distinct set, semi-joined to the history, so the as-of
    join's dimension side holds only the movies that can match.
    """
    ids = history.where(F.col("row.main_actor") == actor).select(F.col("id").alias("_cand")).distinct().hint("merge")
    return history.join(ids, history["id"] == ids["_cand"], "left_semi")


def positioned_rentals(rental_changes: DataFrame) -> DataFrame:
    """Rental changes with a row and a source position, as the as-of join takes them."""
    return rental_changes.where(
        F.col("row").isNotNull() & F.col("file").isNotNull() & F.col("pos").isNotNull() & F.col("row_no").isNotNull()
    ).select(
        "partition", "offset", "file", "pos", "row_no", "row",
        F.col("row.movie_id").alias("_movie_id"), F.col("row.customer_id").alias("_customer_id"),
    )


def as_of_rows(events: DataFrame, movie_history: DataFrame, customer_history: DataFrame,
               actor: str = DEFAULT_ACTOR, keep_position: bool = False) -> DataFrame:
    """As-of enrichment of positioned rental events against movie and customer version histories."""
    movie_versions = _movie_candidates(movie_history, actor)
    matched = joins.enrich_as_of(events, movie_versions, "_movie_id", "movie")
    matched = matched.where(F.col("movie.main_actor") == actor)
    matched = joins.enrich_as_of(matched, customer_history, "_customer_id", "customer")
    extra = ["file", "pos", "row_no"] if keep_position else []
    return decode.distinct_records(_output(matched, extra), OUTPUT_KEY)


def enrich_as_of(feeds: ShopFeeds, actor: str = DEFAULT_ACTOR, keep_position: bool = False) -> DataFrame:
    """Rental changes joined to the movie and customer versions in force at their position.

    A rental without a source position (a flat row) gives nothing. If the version
    in force is a delete, or none exists, the rental gives nothing. The actor test
    applies to the chosen movie version. With `keep_position` the rental's
    position columns `file`, `pos`, `row_no` are kept for ordering the output.
    """
    events = positioned_rentals(feeds.changes("rental"))
    return as_of_rows(events, feeds.history("movie"), feeds.history("customer"), actor, keep_position)


def rental_outcomes(feeds: ShopFeeds, actor: str = DEFAULT_ACTOR) -> DataFrame:
    """Per rental record whose movie ever had `actor`: whether each enrichment mode emits it, and why not.

    No mode emits the others, so they are left out before the joins. Each record is
    joined (left) to the current movie and customer and to the versions in force at
    its position. Repeated deliveries give equal rows; callers remove them after filtering. Columns: partition, offset, rental_id,
    movie_id, customer_id, in_latest, in_as_of and the reason columns of both modes.
    """
    starred = feeds.changes("movie").where(F.col("row.main_actor") == actor).select(
        F.explode(F.array("entity_id", "row.id")).alias("_movie_id"))
    events = _rental_events(feeds).join(starred.distinct().hint("merge"), "_movie_id", "left_semi")
    has_pos = F.col("file").isNotNull() & F.col("pos").isNotNull() & F.col("row_no").isNotNull()
    now = joins.enrich(events, feeds.current("movie"), "_movie_id", "movie_now", how="left")
    now = joins.enrich(now, feeds.current("customer"), "_customer_id", "customer_now", how="left")
    then = joins.enrich_as_of(now, feeds.history("movie"), "_movie_id", "movie_then", how="left")
    then = joins.enrich_as_of(then, feeds.history("customer"), "_customer_id", "customer_then", how="left")
    actor_now = F.coalesce(F.col("movie_now.main_actor") == actor, F.lit(False))
    actor_then = F.coalesce(F.col("movie_then.main_actor") == actor, F.lit(False))
    in_latest = actor_now & F.col("customer_now").isNotNull()
    in_as_of = has_pos & actor_then & F.col("customer_then").isNotNull()
    movie_then_reason = (
        F.when(~has_pos, "no_position")
        .when(~F.col("movie_then_found"), "missing_then")
        .when(F.col("movie_then_deleted"), "deleted_then")
        .when(~actor_then, "actor_then")
    )
    customer_then_reason = (
        F.when(~has_pos, "no_position")
        .when(~F.col("customer_then_found"), "missing_then")
        .when(F.col("customer_then_deleted"), "deleted_then")
    )
    movie_now_reason = F.when(F.col("movie_now").isNull(), "deleted_now").when(~actor_now, "actor_now")
    customer_now_reason = F.when(F.col("customer_now").isNull(), "deleted_now")
    return then.select(
        "partition", "offset",
        F.col("row.id").alias("rental_id"),
        F.col("row.movie_id").alias("movie_id"),
        F.col("row.customer_id").alias("customer_id"),
        in_latest.alias("in_latest"),
        in_as_of.alias("in_as_of"),
        movie_then_reason.alias("movie_then_reason"),
        customer_then_reason.alias("customer_then_reason"),
        movie_now_reason.alias("movie_now_reason"),
        customer_now_reason.alias("customer_now_reason"),
    )


def late_dimension_misses(feeds: ShopFeeds, actor: str = DEFAULT_ACTOR) -> DataFrame:
    """Rental records that exactly one enrichment mode emits, with the reason."""
    outcomes = rental_outcomes(feeds, actor)
    latest_only = F.col("in_latest") & ~F.col("in_as_of")
    differing = decode.distinct_records(outcomes.where(F.col("in_latest") != F.col("in_as_of")), OUTPUT_KEY)
    return differing.select(
        "partition", "offset", "rental_id", "movie_id", "customer_id",
        F.when(latest_only, "latest_only").otherwise("as_of_only").alias("mode"),
        F.when(latest_only, F.col("movie_then_reason")).otherwise(F.col("movie_now_reason")).alias("movie_reason"),
        F.when(latest_only, F.col("customer_then_reason")).otherwise(F.col("customer_now_reason")).alias("customer_reason"),
    )


def enrich_db_lookup(feeds: ShopFeeds, actor: str = DEFAULT_ACTOR) -> DataFrame:
    """Flat rental record with nested movie and customer as the database held them, routed.

    Events are envelope records with an after image. The lookups are left joins to
    the versions in force at each rental's position, so a missing movie or customer
    keeps the event with a null. `route` is 'match' for the actor's movies, else
    'other'; matches carry their indented JSON `body` for the output topic.
    """
    events = (
        feeds.changes("rental")
        .where(F.col("form").isin("schema_envelope", "envelope", "bare_envelope") & F.col("row").isNotNull())
        .select("partition", "offset", "file", "pos", "row_no", "row",
                F.col("row.movie_id").alias("_movie_id"), F.col("row.customer_id").alias("_customer_id"))
    )
    events = decode.distinct_records(events, OUTPUT_KEY)
    looked = joins.enrich_as_of(events, feeds.history("movie"), "_movie_id", "movie", how="left")
    looked = joins.enrich_as_of(looked, feeds.history("customer"), "_customer_id", "customer", how="left")
    flat = looked.select(
        "partition", "offset",
        *[F.col("row")[c].alias(c) for c in schemas.columns("rental")],
        "movie", "customer",
    )
    is_match = F.coalesce(F.col("movie.main_actor") == actor, F.lit(False))
    body_struct = F.struct(*[F.col(c) for c in schemas.columns("rental")], F.col("movie"), F.col("customer"))
    return flat.select(
        "*",
        F.when(is_match, "match").otherwise("other").alias("route"),
        F.when(is_match, encode_json(body_struct, pretty=True)).alias("body"),
    )


def compact_enriched(enriched: DataFrame) -> DataFrame:
    """Last published record per customer key, in (position, partition, offset) order.

    `enriched` is `enrich_as_of(..., keep_position=True)`. The aggregate is a
    `max_by` per customer, combined map-side, so a customer with many matches adds
    one partial row per task rather than a long group.
    """
    order = F.struct("file", "pos", "row_no", "partition", "offset")
    payload = F.struct("partition", "offset", "rental", "movie", "customer")
    last = enriched.groupBy("customer_id").agg(F.max_by(payload, order).alias("_r"))
    return last.select("customer_id", "_r.*")


def publish_key(customer_id: Column) -> Column:
    """Low 32 bits of the id as 4 big-endian bytes."""
    low = customer_id.bitwiseAND(F.lit(0xFFFFFFFF))
    return F.unhex(F.lpad(F.hex(low), 8, "0"))


def enriched_json() -> Column:
    """Compact JSON of an enriched row's rental, movie and customer, null fields written."""
    return encode_json(F.struct("rental", "movie", "customer"))


def encode_enriched(enriched: DataFrame) -> DataFrame:
    """Records ready to publish: 4-byte customer key and compact JSON value."""
    return enriched.select("partition", "offset", publish_key(F.col("customer_id")).alias("key"),
                           enriched_json().alias("value"))
