"""Ready-to-run jobs over a folder of the shop's tables.

Each function takes a SparkSession and the folder that holds the captured
records (`rental_records`, `movie_records`, `customer_records`) and the other
tables (`rental_requests`, `fact_files`, `text_lines`, `chat_updates`) as
Parquet, plus the job's parameters with their defaults, and returns a
DataFrame. Streaming jobs run their stream over the files available now and
return what the stream wrote. Streams keep their state, and jobs that publish or
store rows their output, under a fresh folder below `spark.checkpoint.dir`
unless a parameter names another target.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow import schemas
from changeflow.functions.json import encode_json
from changeflow.functions.text import tokenize
from changeflow.functions.time import utc_day
from changeflow.operators import decode, tables
from changeflow.plans import daily, demand, notify, outreach, rentals, shop, topics
from changeflow.plans.rentals import DEFAULT_ACTOR, ShopFeeds
from changeflow.sinks import outputs, personal, stored
from changeflow.sources.records import read_records, read_table_files
from changeflow.streaming import jobs as streams

SERVER = "shopdb"
DATABASE = "inventory"
CAPTURED = ("rental", "movie", "customer")
DEFAULT_REPLY = f"Hello, it's me: {DEFAULT_ACTOR}"
OUTPUT_TOPIC = "enriched-rentals"


def _feeds(spark: SparkSession, folder: str) -> ShopFeeds:
    return ShopFeeds.load(spark, folder, SERVER, DATABASE)


def _topic(table: str) -> str:
    return decode.topic_name(SERVER, DATABASE, table)


# Records and decoding ------------------------------------------------------

def decode_change_values(spark: SparkSession, folder: str, table: str = "movie") -> DataFrame:
    """Typed changes of one captured table, one row per distinct well-formed record."""
    return decode.decode_values(read_records(spark, folder, table), table, _topic(table))


def decode_record_keys(spark: SparkSession, folder: str, table: str = "rental") -> DataFrame:
    """Row id of every distinct record's key in one records table."""
    return topics.record_keys(read_records(spark, folder, table))


def split_rejected_changes(spark: SparkSession, folder: str, table: str = "rental", strict: bool = False) -> DataFrame:
    """Records of a table's topic set aside as malformed (or, when strict, with unknown fields).

    They are written to a quarantine table and returned from it.
    """
    rejected = topics.rejected_changes(read_records(spark, folder, table), table, _topic(table), strict)
    return stored.keep(rejected, f"{streams.new_work_dir(spark, 'rejected-changes')}/quarantine")


def route_change_topics(spark: SparkSession, folder: str, table: str = "rental", server: str = SERVER,
                        databases: list[str] | None = None) -> DataFrame:
    """Changes of allowed databases with their routed topic name."""
    return topics.route_topics(read_records(spark, folder, table), table, server, databases or [DATABASE])


def dedupe_change_records(spark: SparkSession, folder: str, table: str = "rental") -> DataFrame:
    """A records table without repeated deliveries."""
    return topics.dedupe_records(read_records(spark, folder, table))


def change_format_census(spark: SparkSession, folder: str, table: str = "rental") -> DataFrame:
    """Records per topic, connector version and value form."""
    return topics.format_census(read_records(spark, folder, table), table)


def detect_unknown_columns(spark: SparkSession, folder: str, table: str = "rental") -> DataFrame:
    """Fields in captured rows that the table does not have."""
    return topics.unknown_columns(read_records(spark, folder, table), table, _topic(table))


def partition_offset_ranges(spark: SparkSession, folder: str, table: str = "rental") -> DataFrame:
    """Offsets and arrival times per topic partition."""
    return topics.offset_ranges(read_records(spark, folder, table))


def read_change_topics(spark: SparkSession, folder: str, table: str = "rental", topic_names: list[str] | None = None,
                       start="earliest") -> DataFrame:
    """Distinct records of the listed topics from the given start positions."""
    return topics.read_from(read_records(spark, folder, table), topic_names or [_topic(table)], start)


def extract_json_paths(spark: SparkSession, folder: str, paths: list[str] | None = None) -> DataFrame:
    """Text at JSON paths of every distinct rental record's value."""
    return topics.json_paths(read_records(spark, folder, "rental"), paths)


def convert_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Rental start dates as timestamps and back as epoch milliseconds."""
    return topics.start_times(read_records(spark, folder, "rental"), _topic("rental"))


def capture_lag_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Capture delay per source table and day."""
    return topics.capture_lag_daily({t: read_records(spark, folder, t) for t in CAPTURED})


def capture_lag_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate capture delay percentiles per source table."""
    return topics.capture_lag_percentiles({t: read_records(spark, folder, t) for t in CAPTURED})


def tap_record_counts(spark: SparkSession, folder: str, rows: int = 20) -> DataFrame:
    """Rental records passed through unchanged, showing a few and reporting the count of all."""
    passed, seen = outputs.tap(read_records(spark, folder, "rental"), rows)
    kept = stored.keep(passed, f"{streams.new_work_dir(spark, 'passed-records')}/records")
    print(f"{seen.get['records']} records")
    return kept


def audit_change_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Changes that do not start from the row that the change before them left, counted per table and operation.

    Each of them is written to the table `broken` with its position and problem.
    """
    work = streams.new_work_dir(spark, "change-chain")
    parts = [topics.change_chain(read_records(spark, folder, t), t, _topic(t)) for t in CAPTURED]
    checked = stored.keep(parts[0].unionByName(parts[1]).unionByName(parts[2]), f"{work}/checked")
    outputs.archive(checked.where(F.col("problem").isNotNull()), f"{work}/broken")
    return topics.chain_summary(checked)


# Current tables and versions --------------------------------------------------

def fold_latest_table(spark: SparkSession, folder: str, table: str = "movie") -> DataFrame:
    """Current table folded from a captured table's changes."""
    return shop.fold_table(_feeds(spark, folder), table)


def snapshot_to_changes(spark: SparkSession, folder: str, file: str = "mysql-bin.000001", pos: int = 4,
                        ts_ms: int = 0) -> DataFrame:
    """Create events for the current movie table at one snapshot position."""
    return shop.snapshot(_feeds(spark, folder), "movie", file, pos, ts_ms)


def diff_table_versions(spark: SparkSession, folder: str,
                        cut_old: tuple[str, int, int] = ("mysql-bin.000020", 0, 0),
                        cut_new: tuple[str, int, int] = ("mysql-bin.000045", 0, 0)) -> DataFrame:
    """Change events between the movie table at two source positions."""
    return shop.diff_versions(_feeds(spark, folder), "movie", cut_old, cut_new)


def apply_changes_to_table(spark: SparkSession, folder: str, cut: str = "2026-03-01 00:00:00") -> DataFrame:
    """The movie table stored before `cut`, replaced by its merge with the changes from `cut` on."""
    path = f"{streams.new_work_dir(spark, 'movies')}/table"
    before, changes = shop.table_and_changes(_feeds(spark, folder), "movie", cut)
    return stored.write_version(tables.apply_changes(stored.write_version(before, path), changes, "movie"), path)


def run_column_updates(spark: SparkSession, folder: str, cut: str = "2026-03-01 00:00:00") -> DataFrame:
    """The movie table stored before `cut` after a script that repeats, column by column, the updates received from `cut` on."""
    path = f"{streams.new_work_dir(spark, 'movies')}/table"
    before, changes = shop.table_and_changes(_feeds(spark, folder), "movie", cut)
    updated = tables.apply_column_updates(stored.write_version(before, path), tables.column_updates(changes, "movie"), "movie")
    return stored.write_version(updated, path)


def undo_script_updates(spark: SparkSession, folder: str, since: str = "2026-03-19 09:00:00",
                        until: str = "2026-03-19 09:10:00") -> DataFrame:
    """What a script did to the movie table in a period, undone in the stored table where nothing has changed since."""
    work, feeds = streams.new_work_dir(spark, "movies"), _feeds(spark, folder)
    done = stored.keep(shop.script_updates(feeds, since, until), f"{work}/updates")
    movies = stored.write_version(feeds.current("movie"), f"{work}/table")
    stored.write_version(shop.undo_updates(movies, done), f"{work}/table")
    return done


def rekey_table_by_field(spark: SparkSession, folder: str, new_key: str = "customer_id",
                         keep_deleted: bool = False) -> DataFrame:
    """Per customer, the rental row changed most recently."""
    return shop.rekey_rentals(_feeds(spark, folder), new_key, keep_deleted)


def dimension_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every movie version with the positions where it is in force."""
    return shop.version_history(_feeds(spark, folder), "movie")


def collect_rentals_per_parent(spark: SparkSession, folder: str) -> DataFrame:
    """Each current customer with its current rentals."""
    return shop.rentals_per_customer(_feeds(spark, folder))


def page_sorted_rows(spark: SparkSession, folder: str, sort: list[tuple[str, bool]] | None = None, number: int = 0,
                     size: int = 20) -> DataFrame:
    """One page of the current movie table with totals."""
    return shop.page(_feeds(spark, folder), sort, number, size)


def orphan_rental_references(spark: SparkSession, folder: str) -> DataFrame:
    """Current rentals whose movie or customer is not current."""
    return shop.orphan_references(_feeds(spark, folder))


def join_keep_tombstones(spark: SparkSession, folder: str) -> DataFrame:
    """Rental records left-joined to current movies; deletes keep their key with a null value."""
    return shop.keep_tombstones(_feeds(spark, folder))


def join_dimension_as_of(spark: SparkSession, folder: str, how: str = "inner") -> DataFrame:
    """Rental records with the movie version in force at their position."""
    return shop.movie_as_of(_feeds(spark, folder), how)


def join_latest_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Rental records inner-joined to the current movie table."""
    return shop.movie_latest(_feeds(spark, folder))


def lookup_by_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Current movies requested by id in the rental requests."""
    requests = read_table_files(spark, folder, "rental_requests")
    return shop.movies_by_id(_feeds(spark, folder), requests)


def customer_rental_history(spark: SparkSession, folder: str, customers: list[int] | None = None) -> DataFrame:
    """Current rentals of the given customers (all by default) with movie and customer."""
    return shop.rental_history(_feeds(spark, folder), customers)


def derive_display_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Display columns of current rentals."""
    return shop.display_labels(_feeds(spark, folder))


def resolve_customer_by_login(spark: SparkSession, folder: str) -> DataFrame:
    """Web logins resolved to customers."""
    return shop.resolve_logins(_feeds(spark, folder), read_table_files(spark, folder, "rental_requests"))


def check_rental_references(spark: SparkSession, folder: str) -> DataFrame:
    """REST requests flagged by whether their movie and customer exist.

    Good and bad requests are two outputs, the subfolders `ok=true` and `ok=false`.
    """
    checked = shop.check_requests(_feeds(spark, folder), read_table_files(spark, folder, "rental_requests"))
    return stored.keep(checked, f"{streams.new_work_dir(spark, 'checked-requests')}/requests", split_by="ok")


def accept_rental_requests(spark: SparkSession, folder: str, rental_table: str | None = None) -> DataFrame:
    """Every rental request accepted with a new rental id or rejected with a reason.

    Accepted requests are appended to the rental table at `rental_table`, whose ids
    are never given again; the decisions, with the reasons of the rejected ones, are kept.
    """
    work = streams.new_work_dir(spark, "rental-requests")
    rental_table = rental_table or f"{work}/rentals"
    rented = spark.read.parquet(rental_table) if stored.is_complete(spark, rental_table) else None
    requests = read_table_files(spark, folder, "rental_requests")
    decisions = stored.keep(shop.accept_requests(_feeds(spark, folder), requests, rented=rented), f"{work}/decisions")
    shop.append_rows(shop.accepted_rentals(decisions), rental_table)
    return decisions


def peak_copies_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    """The most rentals of each movie that were out at the same time: the copies that the shop needs."""
    return demand.peak_copies(_feeds(spark, folder).current("rental"))


def rank_actors_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Main actors ranked by the rentals of their movies in each week."""
    feeds = _feeds(spark, folder)
    return demand.actors_by_week(feeds.current("rental"), feeds.current("movie"))


def measure_outreach_effect(spark: SparkSession, folder: str, actor: str = DEFAULT_ACTOR, days: int = 14) -> DataFrame:
    """How often customers rent again within `days` of a rental that triggered a contact, against all other rentals."""
    feeds = _feeds(spark, folder)
    contacted = rentals.enrich_as_of(feeds, actor).select(F.col("rental.id").alias("rental_id"))
    return demand.outreach_effect(feeds.current("rental"), contacted, days)


# Enrichment ----------------------------------------------------------------------

def _published(spark: SparkSession, enriched: DataFrame, target: str | None) -> DataFrame:
    """Store enriched rentals, publish them from there to the output topic and return them."""
    work = streams.new_work_dir(spark, "published")
    rows = stored.keep(enriched, f"{work}/rows")
    outputs.write_topic(rentals.encode_enriched(rows), OUTPUT_TOPIC, target or f"{work}/topic")
    return rows


def enrich_rentals_latest(spark: SparkSession, folder: str, actor: str = DEFAULT_ACTOR,
                          target: str | None = None) -> DataFrame:
    """The actor's rental changes with the current movie and customer, published to the topic at `target`."""
    return _published(spark, rentals.enrich_latest(_feeds(spark, folder), actor), target)


def enrich_rentals_as_of(spark: SparkSession, folder: str, actor: str = DEFAULT_ACTOR,
                         target: str | None = None) -> DataFrame:
    """The actor's rental changes with the versions in force then, published to the topic at `target`."""
    return _published(spark, rentals.enrich_as_of(_feeds(spark, folder), actor), target)


def enrich_rentals_db_lookup(spark: SparkSession, folder: str, actor: str = DEFAULT_ACTOR,
                             target: str | None = None) -> DataFrame:
    """Rental envelopes with movie and customer looked up, routed by actor.

    Matches are published to the topic at `target`; the others are logged in a table of their own.
    """
    work = streams.new_work_dir(spark, "looked-up")
    rows = stored.keep(rentals.enrich_db_lookup(_feeds(spark, folder), actor), f"{work}/rows")
    matches = rows.where(F.col("route") == "match")
    outputs.write_topic(matches.select(rentals.publish_key(F.col("customer_id")).alias("key"), F.col("body").alias("value")),
                        OUTPUT_TOPIC, target or f"{work}/topic")
    outputs.archive(rows.where(F.col("route") == "other").select("partition", "offset", "id"), f"{work}/others")
    return rows


def maintain_enriched_view(spark: SparkSession, folder: str, actor: str = DEFAULT_ACTOR, work: str | None = None,
                           last: date | None = None) -> DataFrame:
    """What each day changed in the view of the actor's current rentals with their movie and customer.

    The view is stored, and the changes are published to the output topic, keyed by rental. Give the same
    folder `work` again to add the days since. `last` is the last day to publish, by default that of the last
    record; while records still arrive, give the last day that is over.
    """
    work, feeds = work or streams.new_work_dir(spark, "enriched-view"), _feeds(spark, folder)
    last = last or max((day for t in CAPTURED if (day := daily.log_days(feeds.records(t), _topic(t))[1])), default=None)
    changes = [feeds.changes(t) for t in CAPTURED]
    if last is not None:
        changes = [c.where(utc_day(F.unix_millis("timestamp")) <= F.lit(last)) for c in changes]
    states = stored.keep(daily.view_states(*changes, actor), f"{streams.new_work_dir(spark, 'view-states')}/states")
    if last is None:
        return daily.view_changes(states)
    rows = stored.add_days(daily.view_changes(states), f"{work}/changes", "day", last)
    stored.write_once(states.where(F.col("until") == F.lit(daily.OPEN)).select("rental", "movie", "customer"), f"{work}/view/p{last}")
    for part in stored.part_names(spark, f"{work}/changes"):
        if not stored.is_complete(spark, f"{work}/topic/{part}"):
            published = spark.read.parquet(f"{work}/changes/{part}")
            outputs.write_topic(published.select(rentals.publish_key(F.col("rental_id")).alias("key"), encode_json(F.struct(*published.columns)).alias("value")),
                                OUTPUT_TOPIC, f"{work}/topic/{part}", "overwrite")
    return rows


def late_dimension_misses(spark: SparkSession, folder: str, actor: str = DEFAULT_ACTOR) -> DataFrame:
    """Rental records that only one enrichment mode emits, with the reason."""
    return rentals.late_dimension_misses(_feeds(spark, folder), actor)


def compact_enriched_topic(spark: SparkSession, folder: str, actor: str = DEFAULT_ACTOR) -> DataFrame:
    """Each customer's latest matching rental, as a compacted output topic keeps it."""
    enriched = rentals.enrich_as_of(_feeds(spark, folder), actor, keep_position=True)
    return rentals.compact_enriched(enriched)


def encode_enriched_records(spark: SparkSession, folder: str, actor: str = DEFAULT_ACTOR,
                            target: str | None = None) -> DataFrame:
    """Enriched rentals as published to the topic at `target`, with a 4-byte key and a JSON value."""
    return rentals.encode_enriched(_published(spark, rentals.enrich_as_of(_feeds(spark, folder), actor), target))


# Delivery ---------------------------------------------------------------------------

def load_fact_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Fact catalogue elements with their position; files that fail to parse are reported in a table."""
    files = read_table_files(spark, folder, "fact_files")
    outputs.archive(notify.failed_catalog_files(files), f"{streams.new_work_dir(spark, 'fact-catalog')}/failed")
    return notify.fact_catalog(files)


def attach_random_fact(spark: SparkSession, folder: str, file_name: str = notify.DEFAULT_CATALOG_FILE,
                       seed: int = 0, bound: int | None = None) -> DataFrame:
    """A repeatable random catalogue fact for each enriched rental."""
    enriched = rentals.enrich_as_of(_feeds(spark, folder))
    return notify.random_facts(enriched, read_table_files(spark, folder, "fact_files"), file_name, seed, bound)


def deliver_fact_notifications(spark: SparkSession, folder: str, chat_id: int = 0,
                               prefix: str = notify.DEFAULT_PREFIX, seed: int = 0,
                               bound: int | None = None, client: Callable[[], object] | None = None) -> DataFrame:
    """The stored outbox of fact messages, one per enriched rental, sent through `client` when given."""
    enriched = rentals.enrich_as_of(_feeds(spark, folder))
    messages = notify.outbox(enriched, read_table_files(spark, folder, "fact_files"), chat_id, prefix,
                             seed=seed, bound=bound)
    return _sent(spark, messages, client)


def _sent(spark: SparkSession, messages: DataFrame, client: Callable[[], object] | None) -> DataFrame:
    """Store messages and send them from there, so that a resend keeps their ids and texts."""
    outbox = stored.keep(messages, f"{streams.new_work_dir(spark, 'messages')}/outbox")
    if client is not None:
        outputs.deliver(notify.addressed(outbox), client)
    return outbox


def upsert_crm_contacts(spark: SparkSession, folder: str, suffix: str = "@example.com",
                        contact_table: str | None = None) -> DataFrame:
    """The contact table at `contact_table` after an upsert of the customers with matching rentals, by email."""
    work = streams.new_work_dir(spark, "contacts")
    enriched = rentals.enrich_as_of(_feeds(spark, folder), keep_position=True)
    updates = stored.keep(notify.contacts(enriched, suffix), f"{work}/updates")
    return stored.upsert_version(updates, contact_table or f"{work}/table", "email")


def outreach_from_requests(spark: SparkSession, folder: str, actor: str = DEFAULT_ACTOR, suffix: str = "@example.com",
                           work: str | None = None, client: Callable[[], object] | None = None) -> DataFrame:
    """Rental requests taken through the whole chain: saved rental, contact and message for each match.

    Give the same folder `work` again to continue there: requests that it has decided are not repeated.
    """
    return outreach.run_outreach(_feeds(spark, folder), read_table_files(spark, folder, "rental_requests"),
                                 read_table_files(spark, folder, "fact_files"), work or streams.new_work_dir(spark, "outreach"),
                                 actor, suffix, client)


def redact_deleted_customers(spark: SparkSession, folder: str, actor: str = DEFAULT_ACTOR) -> DataFrame:
    """Enriched rentals archived by customer, with the names and handles of customers since deleted taken out."""
    feeds, archive = _feeds(spark, folder), streams.new_work_dir(spark, "customer-archive")
    personal.archive_by_customer(rentals.enrich_as_of(feeds, actor), archive)
    personal.redact_customers(spark, archive, shop.deleted_customers(feeds))
    return personal.read_archive(spark, archive)


def remind_due_rentals(spark: SparkSession, folder: str, work: str | None = None, client: Callable[[], object] | None = None) -> DataFrame:
    """Reminders of rentals on the day they are due back, as the rental table stood when that day began.

    Each has a message in the outbox, sent through `client` when given. Give the same folder `work` again to
    continue there: only the days since are added, and only messages not known to be sent go out.
    """
    work, feeds = work or streams.new_work_dir(spark, "reminders"), _feeds(spark, folder)
    changes = stored.keep(feeds.changes("rental").select("entity_id", "partition", "offset", "timestamp", "row"),
                          f"{streams.new_work_dir(spark, 'rental-changes')}/changes")
    reminders = daily.due_reminders(changes)
    first, last = daily.log_days(feeds.records("rental"), _topic("rental"))
    if last is None:
        return reminders.limit(0)
    rows = stored.add_days(reminders.where(F.col("due_day") > F.lit(first)), f"{work}/reminders", "due_day", last)
    for part in stored.part_names(spark, f"{work}/reminders"):
        messages = stored.write_once(daily.reminder_messages(spark.read.parquet(f"{work}/reminders/{part}")), f"{work}/messages/{part}")
        if client is not None and not stored.is_complete(spark, f"{work}/messages-sent/{part}"):
            outputs.deliver(notify.addressed(messages), client)
            stored.write_once(messages.limit(0), f"{work}/messages-sent/{part}")
    return rows


def reply_to_chat_updates(spark: SparkSession, folder: str, text: str = DEFAULT_REPLY,
                          client: Callable[[], object] | None = None) -> DataFrame:
    """A fixed reply to each distinct inbound chat update, sent through `client` when given."""
    return _sent(spark, notify.replies(read_table_files(spark, folder, "chat_updates"), text), client)


# Words ------------------------------------------------------------------------------

def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Word tokens of every text line with their position."""
    return tokenize(read_table_files(spark, folder, "text_lines"), "value", keep=["line_id"])


# Reference SQL (DuckDB) for the word count: Java-style split of lower-cased lines.
WORD_COUNT_SQL = """
WITH lines AS (
  SELECT lower(value) AS l, regexp_replace(lower(value), '[^A-Za-z0-9_]+$', '') AS s
  FROM text_lines WHERE value IS NOT NULL
), toks AS (
  SELECT CASE WHEN l = '' THEN [''] WHEN s = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(s, '[^A-Za-z0-9_]+') END AS words
  FROM lines
)
SELECT word, count(*) AS count FROM (SELECT unnest(words) AS word FROM toks) GROUP BY word
"""


def word_count_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each word over all text lines."""
    lines = read_table_files(spark, folder, "text_lines").where(F.col("value").isNotNull())
    return tokenize(lines, "value").groupBy("word").count()


# Streams ------------------------------------------------------------------------------

def _files(folder: str, names: list[str]) -> str:
    """A glob naming the given tables of a folder, usable as a file stream source."""
    return f"{folder.rstrip('/')}/{{{','.join(names)}}}.parquet"


def _table_stream(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    schema = schema or read_table_files(spark, folder, name).schema
    return spark.readStream.schema(schema).parquet(_files(folder, [name]))


def _records_stream(spark: SparkSession, folder: str, tables: tuple[str, ...]) -> DataFrame:
    return spark.readStream.schema(schemas.RECORD_SCHEMA).parquet(_files(folder, [f"{t}_records" for t in tables]))


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def maintain_movie_table(spark: SparkSession, folder: str) -> DataFrame:
    """The movie table kept current by a stream over the movie records."""
    return _maintain(spark, folder, "movie")


def maintain_customer_table(spark: SparkSession, folder: str) -> DataFrame:
    """The customer table kept current by a stream over the customer records."""
    return _maintain(spark, folder, "customer")


def _maintain(spark: SparkSession, folder: str, table: str) -> DataFrame:
    work = streams.new_work_dir(spark, f"{table}-table")
    query = streams.maintain_table(_records_stream(spark, folder, (table,)), table, _topic(table),
                                   f"{work}/table", f"{work}/checkpoint")
    _await(query)
    return streams.read_kept_table(spark, f"{work}/table", table)


def enrich_rentals_stream(spark: SparkSession, folder: str, actor: str = DEFAULT_ACTOR) -> DataFrame:
    """The as-of enrichment run as a stream over the three topics, published as it grows; its final output."""
    work, output = _enriched_stream_output(spark, folder, actor)

    def publish(batch: DataFrame, batch_id: int) -> None:
        outputs.write_topic(rentals.encode_enriched(batch), OUTPUT_TOPIC, f"{work}/topic/batch_id={batch_id}", "overwrite")

    for query in streams.fan_out(spark, work, output.schema, {"topic": publish}, f"{work}/consumers"):
        _await(query)
    return output


def word_count_running(spark: SparkSession, folder: str) -> DataFrame:
    """Running word counts over the stream of text lines; the last count of each word."""
    work = streams.new_work_dir(spark, "word-counts")
    lines = _table_stream(spark, folder, "text_lines")
    _await(streams.running_counts(lines, "value", work))
    return streams.read_latest_counts(spark, work)


def archive_chat_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Inbound chat updates archived once each; the archive read back."""
    work = streams.new_work_dir(spark, "chat-archive")
    updates = _table_stream(spark, folder, "chat_updates")
    _await(streams.archive_updates(updates, f"{work}/archive", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/archive")


def _enriched_stream_output(spark: SparkSession, folder: str, actor: str) -> tuple[str, DataFrame]:
    work = streams.new_work_dir(spark, "enrichment")
    _await(streams.run_enrichment(_records_stream(spark, folder, CAPTURED), work, actor, SERVER, DATABASE))
    return work, streams.read_enrichment_output(spark, work)


def archive_enriched_rentals(spark: SparkSession, folder: str, actor: str = DEFAULT_ACTOR) -> DataFrame:
    """Enriched rentals archived from the output stream; the archive read back."""
    work, _ = _enriched_stream_output(spark, folder, actor)
    schema = streams.read_enrichment_output(spark, work, keep_position=True).schema

    def to_archive(batch: DataFrame, batch_id: int) -> None:
        encoded = batch.select("partition", "offset", "customer_id", rentals.enriched_json().alias("value"))
        outputs.archive(encoded, f"{work}/archive", batch_id=batch_id)

    queries = streams.fan_out(spark, work, schema, {"archive": to_archive}, f"{work}/consumers")
    for q in queries:
        _await(q)
    return spark.read.parquet(f"{work}/archive").drop("batch_id")


def fan_out_enriched_stream(spark: SparkSession, folder: str, actor: str = DEFAULT_ACTOR) -> DataFrame:
    """The enriched stream fed to the archive, contact and notification consumers.

    Returns one row per consumer with the number of records it holds when all
    of them have caught up.
    """
    work, _ = _enriched_stream_output(spark, folder, actor)
    schema = streams.read_enrichment_output(spark, work, keep_position=True).schema
    facts = read_table_files(spark, folder, "fact_files")

    def archive_consumer(batch: DataFrame, batch_id: int) -> None:
        outputs.archive(rentals.encode_enriched(batch), f"{work}/archive", batch_id=batch_id)

    def contact_consumer(batch: DataFrame, batch_id: int) -> None:
        notify.contacts(batch, keep_position=True).write.mode("overwrite").parquet(f"{work}/contacts/batch_id={batch_id}")

    def notification_consumer(batch: DataFrame, batch_id: int) -> None:
        outputs.archive(notify.outbox(batch, facts), f"{work}/outbox", batch_id=batch_id)

    consumers = {"archive": archive_consumer, "contacts": contact_consumer, "notifications": notification_consumer}
    for q in streams.fan_out(spark, work, schema, consumers, f"{work}/consumers"):
        _await(q)
    contact_deltas = spark.read.parquet(f"{work}/contacts")
    contacts = contact_deltas.groupBy("email").agg(F.max_by(F.struct("customer_id", "last_rental_id"), "position"))
    held = {
        "archive": spark.read.parquet(f"{work}/archive"),
        "contacts": contacts,
        "outbox": spark.read.parquet(f"{work}/outbox"),
    }
    counts = None
    for name, table in held.items():
        part = table.agg(F.count(F.lit(1)).alias("records")).select(F.lit(name).alias("consumer"), "records")
        counts = part if counts is None else counts.unionByName(part)
    return counts
