"""Delivery of matched rentals: fact notifications, CRM contacts, chat replies and archives.

The enriched rentals feed several consumers. Each builds a table that an
external system takes over: an outbox of chat messages with stable ids (so a
resend keeps its id), a contact table upserted by email, replies to inbound
chat messages, and archives. Network clients are supplied by the caller and
run once per partition (`sinks.delivery`), never per row on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.operators import decode, joins
from changeflow.sources.records import read_catalog

DEFAULT_PREFIX = "Le saviez vous? "
DEFAULT_CATALOG_FILE = "facts-fr.json"

# Reference SQL (DuckDB) for the chat replies with the default text.
REPLIES_SQL = """
SELECT DISTINCT update_id, chat_id, message_id AS reply_to, 'Hello, it''s me: Valder Krossmann' AS text
FROM chat_updates
"""


def fact_catalog(fact_files: DataFrame) -> DataFrame:
    """Elements of every catalogue file that is a valid JSON array."""
    rows, _ = read_catalog(fact_files)
    return rows


def failed_catalog_files(fact_files: DataFrame) -> DataFrame:
    """Catalogue files that are not valid JSON arrays, with the reason."""
    _, failed = read_catalog(fact_files)
    return failed


def message_identity(df: DataFrame) -> DataFrame:
    """Stable identity `<partition>-<offset>` of the rental record behind an enriched row."""
    return df.withColumn("identity", F.concat_ws("-", F.col("partition").cast("string"), F.col("offset").cast("string")))


def attach_fact(enriched: DataFrame, fact_files: DataFrame, file_name: str = DEFAULT_CATALOG_FILE, seed: int = 0,
                bound: int | None = None) -> DataFrame:
    """Each enriched row with one catalogue fact picked repeatably from its identity."""
    catalog = fact_catalog(fact_files).where(F.col("file_name") == file_name)
    events = message_identity(enriched)
    picked = joins.attach_random(events, catalog.select("position", "id", "fact"), "identity", seed, bound)
    return picked


def random_facts(enriched: DataFrame, fact_files: DataFrame, file_name: str = DEFAULT_CATALOG_FILE, seed: int = 0,
                 bound: int | None = None) -> DataFrame:
    picked = attach_fact(enriched, fact_files, file_name, seed, bound)
    return picked.select("identity", "index", F.col("id").alias("fact_id"), "fact")


def outbox(enriched: DataFrame, fact_files: DataFrame, chat_id: int = 0, prefix: str = DEFAULT_PREFIX,
           file_name: str = DEFAULT_CATALOG_FILE, seed: int = 0, bound: int | None = None) -> DataFrame:
    """One chat message per enriched row: the prefix and a random fact, under a stable id."""
    picked = attach_fact(enriched, fact_files, file_name, seed, bound)
    return picked.select(
        F.col("identity").alias("message_id"),
        F.lit(chat_id).cast("bigint").alias("chat_id"),
        F.concat(F.lit(prefix), F.col("fact")).alias("text"),
        F.col("id").alias("fact_id"),
        F.col("rental.id").alias("rental_id"),
        "customer_id",
        F.col("rental.movie_id").alias("movie_id"),
    )


def addressed(messages: DataFrame, method: str = "POST", destination: str = "chat") -> DataFrame:
    """Messages with the `headers` of their request: its method and destination, and no inbound header."""
    return messages.withColumn("headers", F.create_map(
        F.lit("method"), F.lit(method), F.lit("destination"), F.lit(destination)))


def contact_email(handle: Column, suffix: str = "@example.com") -> Column:
    """The email behind a chat handle: without one leading '@', and with `suffix`; null when nothing is left."""
    local = F.regexp_replace(handle, "^@", "")
    return F.when(local != "", F.concat(local, F.lit(suffix)))


def contacts(enriched: DataFrame, suffix: str = "@example.com", keep_position: bool = False) -> DataFrame:
    """CRM contacts by email from the enriched rows, the last row per email winning.

    `enriched` carries the rental's position (`file`, `pos`, `row_no`). The email is
    the chat handle without one leading '@' plus `suffix`; rows without a handle, or
    with nothing but the '@', give no contact. The last row per email is a `max_by`, combined map-side, so a
    customer with many rentals is never gathered in one task. With `keep_position`
    the last row's `position` is kept, so contacts of several batches can be merged.
    """
    email = contact_email(F.col("customer.twitter_handle"), suffix)
    order = F.struct("file", "pos", "row_no", "partition", "offset")
    contact = F.struct(
        F.col("customer.id").alias("customer_id"),
        F.col("customer.first_name").alias("first_name"),
        F.col("customer.last_name").alias("last_name"),
        F.col("customer.twitter_handle").alias("twitter_handle"),
        F.col("rental.id").alias("last_rental_id"),
    )
    rows = enriched.select(email.alias("email"), order.alias("_o"), contact.alias("_c")).where(F.col("email").isNotNull())
    last = rows.groupBy("email").agg(F.max_by("_c", "_o").alias("_c"), F.max("_o").alias("position"))
    return last.select("email", "_c.*", *(["position"] if keep_position else []))


def replies(updates: DataFrame, text: str) -> DataFrame:
    """One fixed reply per distinct inbound update, in the same chat."""
    distinct = decode.distinct_records(updates, ["update_id"])
    return distinct.select("update_id", "chat_id", F.col("message_id").alias("reply_to"), F.lit(text).alias("text"))
