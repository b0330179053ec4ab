"""Streaming jobs: kept tables, continuous enrichment, running counts and archives.

State that has to survive restarts lives in two places: Spark's checkpoint
(read positions and aggregation state) and tables written by `foreachBatch`
under the batch id. A batch always reads the state that the batches before it
left and writes its own results under its own id, so when Spark replays a batch
after a failure the rewrite replaces the first attempt instead of adding to it.

Working folders must be on storage that every executor and the driver share;
`new_work_dir` makes one under the folder named by `spark.checkpoint.dir`.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from changeflow import schemas
from changeflow.functions.text import tokenize
from changeflow.operators import decode, tables
from changeflow.plans import rentals
from changeflow.sinks.outputs import count_bytes
from changeflow.sinks.stored import announce, is_complete, new_work_dir

VERSION_COLUMNS = ["entity_id", "file", "pos", "row_no", "partition", "offset", "row"]


def _start(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
           trigger: dict | None, name: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


# Kept tables ---------------------------------------------------------------

def _last_per_id(changes: DataFrame) -> DataFrame:
    """Per id, the change with the highest (partition, offset), deletes included."""
    order = F.struct("partition", "offset")
    last = changes.groupBy(F.col("entity_id").alias("id")).agg(
        F.max_by(F.struct("partition", "offset", "row"), order).alias("_l"))
    return last.select("id", "_l.partition", "_l.offset", "_l.row")


def maintain_table(records: DataFrame, table: str, topic: str, path: str, checkpoint: str,
                   trigger: dict | None = None, compact_every: int = 10, partitions: int | None = None) -> StreamingQuery:
    """Keep a table current as its change records arrive on a stream.

    Each batch writes only its own changes, reduced to the last change per id
    with its partition and offset (deletes included), to `deltas/batch_id=<n>`.
    Every `compact_every` batches the previous base and the deltas since are
    folded into a new base `base/v=<n>`, so a batch costs the size of the batch
    and the full table is rewritten only at compaction. Keeping deletes with
    their offsets means a delete stays in force and a record delivered again
    with an older offset cannot bring an old row back. Every write depends only
    on the batch id and earlier batches, so a replayed batch rewrites the same
    files. `finished/batch_id=<n>` marks each finished batch and names its base, and no
    marker is ever replaced by another batch's, so readers always find one. `partitions`, when
    given, is the number of tasks over which each batch is dealt before decoding.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if partitions:
            batch = batch.repartition(partitions)
        changes = decode.good_changes(decode.decode_changes(batch, table, topic, before=["id"])).where(
            F.col("entity_id").isNotNull())
        _last_per_id(changes.select(*VERSION_COLUMNS)).write.mode("overwrite").parquet(
            f"{path}/deltas/batch_id={batch_id}")
        base = _base_before(batch_id + 1, compact_every)
        if base == batch_id:
            previous = _base_before(batch_id, compact_every)
            folded = _last_per_id(_stored_changes(spark, path, previous, batch_id))
            folded.write.mode("overwrite").parquet(f"{path}/base/v={batch_id}")
        spark.createDataFrame([(batch_id, base)], "version BIGINT, base BIGINT").write.mode("overwrite").json(
            f"{path}/finished/batch_id={batch_id}")

    return _start(records, process, checkpoint, trigger, f"maintain_{table}")


def _base_before(batch_id: int, every: int) -> int:
    """The last compaction batch strictly before `batch_id` (-1 for none)."""
    return ((batch_id // every) * every) - 1


def _stored_changes(spark: SparkSession, path: str, base: int, upto: int) -> DataFrame:
    deltas = spark.read.parquet(f"{path}/deltas").where(
        (F.col("batch_id") > base) & (F.col("batch_id") <= upto)).drop("batch_id")
    if base >= 0:
        deltas = spark.read.parquet(f"{path}/base/v={base}").unionByName(deltas)
    return deltas.withColumnRenamed("id", "entity_id")


def read_kept_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The current rows of a table kept by `maintain_table` (deletes left out)."""
    finished = spark.read.schema("version BIGINT, base BIGINT").json(f"{path}/finished")
    latest = finished.orderBy(F.desc("version")).first()
    stored = _last_per_id(_stored_changes(spark, path, latest["base"], latest["version"]))
    return stored.where(F.col("row").isNotNull()).select("row.*").select(*schemas.columns(table))


# Continuous enrichment ----------------------------------------------------

def runs_of(batches: int, fan_in: int) -> list[tuple[int, int]]:
    """The stored runs that together hold the first `batches` batches, as (level, number), largest first.

    A run of a level holds `fan_in` times as many batches as one of the level below, so there are fewer
    than `fan_in` runs of each level, and their number grows with the logarithm of the batches.
    """
    level, done, runs = 0, 0, []
    while fan_in ** (level + 1) <= batches:
        level += 1
    for size in (fan_in ** k for k in range(level, -1, -1)):
        while done + size <= batches:
            runs.append((level, done // size))
            done += size
        level -= 1
    return runs


def _read_runs(spark: SparkSession, path: str, table: str, runs: list[tuple[int, int]]) -> DataFrame:
    names = [f"{path}/level={level}/run={run}" for level, run in runs]
    return spark.read.schema(_version_schema(table)).option("basePath", path).parquet(*names).drop("level", "run")


def _merge_runs(spark: SparkSession, path: str, table: str, batch_id: int, fan_in: int) -> None:
    """Merge the runs that `batch_id` completes into one of the next level, sorted by id so that readers skip most of it."""
    level = 1
    while (batch_id + 1) % fan_in ** level == 0:
        number = (batch_id + 1) // fan_in ** level - 1
        parts = _read_runs(spark, path, table, [(level - 1, number * fan_in + k) for k in range(fan_in)])
        (parts.repartition("bucket").sortWithinPartitions("bucket", "entity_id")
         .write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/level={level}/run={number}"))
        level += 1


def run_enrichment(records: DataFrame, work_dir: str, actor: str = rentals.DEFAULT_ACTOR,
                   server: str = "shopdb", database: str = "inventory",
                   trigger: dict | None = None, buckets: int = 16, partitions: int | None = None, fan_in: int = 8,
                   on_output: Callable[[int], None] | None = None) -> StreamingQuery:
    """Run the as-of actor enrichment over one stream of all three topics.

    Each batch stores its movie and customer versions (changes with a source
    position) as a run of their own, split into `buckets` folders by a hash of the id.
    Every `fan_in` runs of one size are merged into one of the next, so a batch finds all earlier
    versions in few runs (see `runs_of`). It joins its rental changes to the versions of
    batches up to and including its own, reading only the id buckets its rentals
    name (a set of at most `buckets` numbers), writes the rows to
    `output/batch_id=<n>` and announces them under `announced`, where `fan_out` follows.
    `on_output`, when given, is then called with the batch id. Rows already written are never revisited: a replayed
    batch whose output is complete is skipped, so consumers of the output folder
    never see its rows in new files, and an incomplete one overwrites its own
    folders. `partitions`, when given, is the number of tasks over which each batch
    is dealt before its records are decoded. Each topic of a batch is read from the source on its own and only
    decoded columns are kept: raw values hold long schema texts, of which a task would keep a whole file's.
    """
    topic = {t: decode.topic_name(server, database, t) for t in ("rental", "movie", "customer")}

    def bucket_of(col):
        return F.pmod(F.xxhash64(col), F.lit(buckets))

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if is_complete(spark, f"{work_dir}/output/batch_id={batch_id}"):
            announce(spark, f"{work_dir}/announced", batch_id)
            return
        batch = batch.repartition(partitions) if partitions else batch
        for table in ("movie", "customer"):
            changes = decode.good_changes(decode.decode_changes(batch, table, topic[table], before=["id"]))
            positioned = changes.where(
                F.col("entity_id").isNotNull() & F.col("file").isNotNull() & F.col("pos").isNotNull()
                & F.col("row_no").isNotNull())
            (positioned.select(*VERSION_COLUMNS).withColumn("bucket", bucket_of(F.col("entity_id")))
             .repartition("entity_id")
             .write.mode("overwrite").partitionBy("bucket")
             .parquet(f"{work_dir}/versions/{table}/level=0/run={batch_id}"))
            _merge_runs(spark, f"{work_dir}/versions/{table}", table, batch_id, fan_in)
        rental_changes = decode.good_changes(decode.decode_changes(batch, "rental", topic["rental"], before=["id"]))
        events = rentals.positioned_rentals(rental_changes).persist()
        try:
            histories = {}
            for table, key in (("movie", "_movie_id"), ("customer", "_customer_id")):
                wanted = events.select(F.col(key).alias("entity_id")).where(F.col("entity_id").isNotNull()).distinct()
                needed = [r[0] for r in wanted.select(bucket_of(F.col("entity_id"))).distinct().collect()]
                stored = _read_runs(spark, f"{work_dir}/versions/{table}", table, runs_of(batch_id + 1, fan_in)).where(
                    F.col("bucket").isin(needed)).drop("bucket")
                stored = stored.join(wanted.hint("merge"), "entity_id", "left_semi")
                histories[table] = tables.version_history(stored, table)
            rows = rentals.as_of_rows(events, histories["movie"], histories["customer"], actor, keep_position=True)
            rows.write.mode("overwrite").parquet(f"{work_dir}/output/batch_id={batch_id}")
        finally:
            events.unpersist()
        announce(spark, f"{work_dir}/announced", batch_id)
        if on_output is not None:
            on_output(batch_id)

    return _start(records, process, f"{work_dir}/checkpoint", trigger, "enrichment")


def _version_schema(table: str):
    from pyspark.sql import types as T

    return T.StructType([
        T.StructField("entity_id", T.LongType()), T.StructField("file", T.StringType()),
        T.StructField("pos", T.LongType()), T.StructField("row_no", T.IntegerType()),
        T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
        T.StructField("row", schemas.row_type(table)),
        T.StructField("bucket", T.IntegerType()),
    ])


def read_enrichment_output(spark: SparkSession, work_dir: str, keep_position: bool = False) -> DataFrame:
    """All rows written by `run_enrichment` so far, on request with their source position."""
    rows = spark.read.parquet(f"{work_dir}/output").drop("batch_id")
    return rows if keep_position else rows.drop("file", "pos", "row_no")


# Running word counts ---------------------------------------------------------

def running_counts(lines: DataFrame, text: str, work_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep running word counts and publish each changed count after every batch.

    The counts live in the streaming aggregation's state (checkpointed); each
    batch's changed counts are written to `updates/batch_id=<n>` with a text key
    and an 8-byte big-endian value, as the count topic carries them.
    """
    words = tokenize(lines.where(F.col(text).isNotNull()), text)
    counts = words.groupBy("word").count()

    def process(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("word", "count", F.col("word").alias("key"), count_bytes(F.col("count")).alias("value"))
        out.write.mode("overwrite").parquet(f"{work_dir}/updates/batch_id={batch_id}")

    writer = (counts.writeStream.outputMode("update").foreachBatch(process)
              .option("checkpointLocation", f"{work_dir}/checkpoint").queryName("word_counts")
              .trigger(**(trigger or {"availableNow": True})))
    return writer.start()


def read_latest_counts(spark: SparkSession, work_dir: str) -> DataFrame:
    """The last published count of every word."""
    updates = spark.read.parquet(f"{work_dir}/updates")
    return updates.groupBy("word").agg(F.max_by("count", "batch_id").alias("count"))


# Archives and fan-out ---------------------------------------------------------

def archive_stream(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                   trigger: dict | None = None) -> StreamingQuery:
    """Write a stream to a folder of files; the file sink's log makes it exactly once."""
    writer = (stream.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    return writer.start()


def tap_stream(stream: DataFrame, checkpoint: str, rows: int = 20, trigger: dict | None = None) -> StreamingQuery:
    """Show passing records on the console, at most `rows` per batch, counting all of them.

    The count of each batch is an observed metric, reported in the query's
    progress (`lastProgress["observedMetrics"]["tap"]["records"]`).
    """
    observed = stream.observe("tap", F.count(F.lit(1)).alias("records"))
    writer = (observed.writeStream.format("console").option("numRows", rows).option("truncate", "false")
              .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})))
    return writer.start()


def archive_updates(updates: DataFrame, path: str, checkpoint: str, key: str = "update_id",
                    trigger: dict | None = None) -> StreamingQuery:
    """Archive inbound chat updates once per update id, however often each is delivered.

    The set of ids seen lives in the streaming deduplication state (use the
    RocksDB state store for large histories); the file sink writes many updates
    per file.
    """
    return archive_stream(updates.dropDuplicates([key]), path, checkpoint, trigger=trigger)


def fan_out(spark: SparkSession, work_dir: str, schema, consumers: dict[str, Callable[[DataFrame, int], None]],
            checkpoint_root_dir: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Feed the output of `run_enrichment` in `work_dir` to several consumers, each with its own checkpoint.

    Consumers follow the announcements of committed batches and read those batches only, so what a
    stopped run has left half written never reaches them. Each progresses, fails and restarts on its own.
    """
    def follow(process: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
        def read_announced(announced: DataFrame, batch_id: int) -> None:
            names = [f"{work_dir}/output/batch_id={int(r.value)}" for r in announced.collect()]
            if names:
                process(announced.sparkSession.read.schema(schema).parquet(*names), batch_id)
        return read_announced

    return [_start(spark.readStream.text(f"{work_dir}/announced"), follow(process), f"{checkpoint_root_dir}/{name}", trigger, name)
            for name, process in consumers.items()]


class _Taps(StreamingQueryListener):
    """Hands on what the observation `tap` has counted in each batch of one query."""

    def __init__(self, report: Callable[[int, dict], None]) -> None:
        self.report, self.query, self.ended = report, None, threading.Event()

    def onQueryStarted(self, event) -> None:
        if event.name == "tap":
            self.query = event.id

    def onQueryProgress(self, event) -> None:
        seen = event.progress.observedMetrics.get("tap")
        if event.progress.id == self.query and seen is not None:
            self.report(event.progress.batchId, seen.asDict())

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if event.id == self.query:
            self.ended.set()


def watch_stream(stream: DataFrame, target: str, checkpoint: str, report: Callable[[int, dict], None], rows: int = 20,
                 show: Callable[[str], None] = print, trigger: dict | None = None,
                 feed: Callable[[StreamingQuery], None] | None = None) -> None:
    """Pass a stream of records on to the folder `target` unchanged, show up to `rows` of each batch, and count all of them.

    `report` is called after each batch with its number and `records, first, last`: how many passed and the
    span of their timestamps, counted as they are written. Returns when the stream ends. `feed`, when given, is
    called with the running query to bring in its records; the stream ends when it returns.
    """
    spark, taps = stream.sparkSession, _Taps(report)
    counted = stream.observe("tap", F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))

    def pass_on(batch: DataFrame, batch_id: int) -> None:
        path = f"{target}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        for row in spark.read.schema(batch.schema).parquet(path).limit(rows).collect():
            show(str(row.asDict()))

    spark.streams.addListener(taps)
    try:
        query = _start(counted, pass_on, checkpoint, {"processingTime": "0 seconds"} if feed and not trigger else trigger, "tap")
        if feed:
            try:
                feed(query)
            finally:
                query.stop()
        query.awaitTermination()
        taps.ended.wait(60)
    finally:
        spark.streams.removeListener(taps)
