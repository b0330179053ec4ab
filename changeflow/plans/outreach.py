"""From a rental request to its contact and message, once each, however often the chain is run.

Decisions on requests are the ledger. Each run decides the requests that it does not list yet and
commits them as one part; everything else follows from that part: the saved rentals, the matches
with the target actor, and what goes to the topic, the contacts and the chat. Every output
keeps a folder for each part, so the next run finds what a stopped run has left open and
finishes it, and never repeats what is there. One run at a time may work on a ledger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow import schemas
from changeflow.plans import notify, rentals, shop
from changeflow.sinks import outputs, stored

TOPIC = "enriched-rentals"


def _saved_events(saved: DataFrame) -> DataFrame:
    """Saved rentals as the create events that a capture of their table gives, placed by their id."""
    return saved.select(
        "request_id", "starts_at", F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.lit(None).cast("string").alias("file"), F.col("id").alias("pos"), F.lit(0).alias("row_no"),
        F.struct(*schemas.columns("rental")).alias("row"), F.col("movie_id").alias("_movie_id"), F.col("customer_id").alias("_customer_id"))


def run_outreach(feeds: rentals.ShopFeeds, requests: DataFrame, fact_files: DataFrame, work: str, actor: str = rentals.DEFAULT_ACTOR,
                 suffix: str = "@example.com", client: Callable[[], object] | None = None) -> DataFrame:
    """Decide new requests, then save, publish, contact and message what follows from all decisions in the folder `work`.

    Returns one row per accepted request, of this and earlier runs, whose movie has `actor`. `client`, when
    given, sends the messages; one sent twice after a stop has the same message id.
    """
    spark, ledger = requests.sparkSession, f"{work}/decisions"
    tables_now = stored.new_work_dir(spark, "current-tables")
    movies, customers = (stored.keep(feeds.current(t), f"{tables_now}/{t}") for t in ("movie", "customer"))
    decided = stored.read_parts(spark, ledger)
    fresh = requests if decided is None else requests.join(decided.select("request_id"), "request_id", "left_anti")
    if not fresh.isEmpty():
        rented = None if decided is None else decided.where(F.col("rental_id").isNotNull()).select(F.col("rental_id").alias("id"))
        stored.add_part(shop.accept_requests(feeds, fresh, rented=rented, customers=customers, movies=movies), ledger)

    parts = stored.part_names(spark, ledger)
    for part in parts:
        decisions = spark.read.parquet(f"{ledger}/{part}")
        new_rentals = decisions.where(F.col("status") == "accepted").select(
            "request_id", F.col("start_date").alias("starts_at"), *shop.rental_columns())
        saved = stored.write_once(new_rentals, f"{work}/rentals/{part}")
        matches = stored.write_once(rentals.latest_rows(_saved_events(saved), movies, customers, actor,
                                                        ["request_id", "starts_at", "file", "pos", "row_no"]), f"{work}/matches/{part}")
        if not stored.is_complete(spark, f"{work}/topic/{part}"):
            outputs.write_topic(rentals.encode_enriched(matches), TOPIC, f"{work}/topic/{part}", "overwrite")
        updates = stored.write_once(notify.contacts(matches, suffix), f"{work}/contact-updates/{part}")
        if not stored.is_complete(spark, f"{work}/contacts-done/{part}"):
            stored.upsert_version(updates, f"{work}/contacts", "email")
            stored.write_once(updates.limit(0), f"{work}/contacts-done/{part}")
        messages = stored.write_once(notify.outbox(matches, fact_files), f"{work}/messages/{part}")
        if client is not None and not stored.is_complete(spark, f"{work}/messages-sent/{part}"):
            outputs.deliver(notify.addressed(messages), client)
            stored.write_once(messages.limit(0), f"{work}/messages-sent/{part}")

    if not parts:
        return spark.createDataFrame([], "request_id bigint, rental_id bigint, customer_id bigint, movie_id bigint, start_date timestamp, "
                                         "rental_duration int, email string")
    matched = spark.read.parquet(*[f"{work}/matches/{p}" for p in parts])
    return matched.select("request_id", F.col("rental.id").alias("rental_id"), "customer_id", F.col("rental.movie_id").alias("movie_id"),
                          F.col("starts_at").alias("start_date"), F.col("rental.rental_duration").alias("rental_duration"),
                          notify.contact_email(F.col("customer.twitter_handle"), suffix).alias("email"))
