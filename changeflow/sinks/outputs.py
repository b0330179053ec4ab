"""Sinks: topics, taps, archives, contact tables, outboxes and service calls.

Every sink takes a batch DataFrame; the streaming jobs call them from
`foreachBatch` with the batch id so that a replayed batch overwrites its own
output instead of adding to it. Calls to external services run once per
partition with a client the caller supplies, so connections are opened on the
executors and reused for the whole partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T


def count_bytes(count_col: Column) -> Column:
    """A 64-bit count as 8 big-endian bytes."""
    return F.unhex(F.lpad(F.hex(count_col.cast("bigint")), 16, "0"))


def write_topic(df: DataFrame, topic: str, target: str, mode: str = "append",
                options: dict[str, str] | None = None) -> None:
    """Publish `key` and `value` columns to a topic, or to a folder with the same columns.

    A target `kafka://host:port` uses Spark's Kafka sink; any other target is a
    folder of Parquet files holding `topic, key, value`.
    """
    out = df.select(F.lit(topic).alias("topic"), "key", "value")
    if target.startswith("kafka://"):
        opts = {"kafka.bootstrap.servers": target[len("kafka://"):], **(options or {})}
        out.write.format("kafka").options(**opts).save()
    else:
        out.write.mode(mode).parquet(target)


def tap(df: DataFrame, rows: int = 20, show: Callable[[str], None] = print) -> tuple[DataFrame, Observation]:
    """Pass records through unchanged, showing at most `rows` of them and counting all.

    The count is an observed metric: it is filled in when the returned DataFrame
    is consumed, without a second pass over the data. The shown rows come from a
    limited read of the input.
    """
    seen = Observation("tap")
    observed = df.observe(seen, F.count(F.lit(1)).alias("records"))
    for row in df.limit(rows).collect():
        show(str(row.asDict()))
    return observed, seen


def archive(df: DataFrame, path: str, fmt: str = "parquet", batch_id: int | None = None,
            records_per_file: int | None = None) -> None:
    """Write records to a folder of files, many records per file.

    With a batch id the records go to `batch_id=<n>` and replace what a previous
    attempt of the same batch wrote there, so a replay does not repeat records.
    """
    writer = df.write.format(fmt)
    if records_per_file:
        writer = writer.option("maxRecordsPerFile", records_per_file)
    target = path if batch_id is None else f"{path.rstrip('/')}/batch_id={batch_id}"
    writer.mode("overwrite" if batch_id is not None else "append").save(target)


def upsert_by_key(stored: DataFrame | None, updates: DataFrame, key: str) -> DataFrame:
    """Rows of `updates` replace stored rows with the same key; other stored rows stay.

    Stored rows whose key is updated are removed with an anti-join and the updates
    are added, so running it again with the same updates gives the same table.
    """
    if stored is None:
        return updates
    kept = stored.join(updates.select(key), key, "left_anti")
    return kept.unionByName(updates)


def deliver(outbox: DataFrame, client_factory: Callable[[], object]) -> None:
    """Send each outbox row through a client made once per partition.

    The client needs a `send(row_dict)` method and may have `close()`. Delivery is
    at least once: a retried task sends its rows again with the same message ids,
    so the receiving side can drop repeats.
    """
    def send_partition(rows: Iterator) -> None:
        client = client_factory()
        try:
            for row in rows:
                client.send(row.asDict())
        finally:
            close = getattr(client, "close", None)
            if close is not None:
                close()

    outbox.foreachPartition(send_partition)


def call_service(events: DataFrame, client_factory: Callable[[], object], request: str,
                 reply_schema: T.StructType | str, reply_name: str = "reply") -> DataFrame:
    """Call a service once per event and attach its parsed JSON reply.

    `client_factory` builds one client per Arrow batch stream (one per partition);
    its `call(request_text) -> reply_text` is applied to the `request` column. The
    reply text is parsed with `from_json` on the JVM side.
    """
    import pandas as pd

    out_schema = T.StructType(events.schema.fields + [T.StructField("_reply_text", T.StringType())])

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        try:
            for batch in batches:
                batch = batch.copy()
                batch["_reply_text"] = [client.call(x) for x in batch[request]]
                yield batch
        finally:
            close = getattr(client, "close", None)
            if close is not None:
                close()

    called = events.mapInPandas(per_partition, out_schema)
    return called.withColumn(reply_name, F.from_json("_reply_text", reply_schema)).drop("_reply_text")
