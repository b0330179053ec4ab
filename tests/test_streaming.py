"""Streams over landed record files equal their batch counterparts, across restarts."""

import pytest
from pyspark.sql import functions as F

from changeflow import jobs, schemas
from changeflow.functions.text import tokenize
from changeflow.sinks import outputs
from changeflow.sources.records import read_records, read_table_files
from changeflow.streaming import jobs as streams

ACTOR = "Valder Krossmann"
CUT = "2026-03-01 00:00:00"


def _land(spark, source, landing, tables, before):
    for table in tables:
        records = read_records(spark, source, table)
        cond = F.col("timestamp") < F.to_timestamp(F.lit(CUT))
        records.where(cond if before else ~cond).write.mode("append").parquet(
            f"{landing}/{'a' if before else 'b'}_{table}")


def _stream(spark, landing):
    return spark.readStream.schema(schemas.RECORD_SCHEMA).option("recursiveFileLookup", "true").parquet(landing)


@pytest.mark.parametrize("compact_every", [1, 10])
def test_kept_table_equals_fold_across_restart(spark, data_dir, work_dir, compact_every):
    source = f"{data_dir}/odd"
    landing = f"{work_dir}/landing"
    for before in (True, False):
        _land(spark, source, landing, ["movie"], before)
        q = streams.maintain_table(_stream(spark, landing), "movie", "shopdb.inventory.movie",
                                   f"{work_dir}/table", f"{work_dir}/ckpt", compact_every=compact_every)
        q.awaitTermination()
    kept = {r["id"]: r.asDict() for r in streams.read_kept_table(spark, f"{work_dir}/table", "movie").collect()}
    folded = {r["id"]: r.asDict() for r in jobs.fold_latest_table(spark, source, "movie").collect()}
    assert kept == folded


def test_stream_enrichment_equals_as_of_across_restart(spark, data_dir, work_dir):
    source = f"{data_dir}/sf0.001"
    landing = f"{work_dir}/landing"
    for before in (True, False):
        _land(spark, source, landing, ["rental", "movie", "customer"], before)
        streams.run_enrichment(_stream(spark, landing), work_dir, ACTOR, fan_in=2).awaitTermination()
    streamed = streams.read_enrichment_output(spark, work_dir)
    batch = jobs.enrich_rentals_as_of(spark, source, ACTOR)
    cols = ["partition", "offset", "customer_id", "rental", "movie", "customer"]
    assert streamed.count() == batch.count()
    assert streamed.select(*cols).exceptAll(batch.select(*cols)).count() == 0


def test_stream_enrichment_keeps_no_raw_values(spark, data_dir, work_dir, monkeypatch):
    kind, kept = type(spark.range(1)), []
    persist, cache = kind.persist, kind.cache
    monkeypatch.setattr(kind, "persist", lambda self, *level: kept.append(self.columns) or persist(self, *level))
    monkeypatch.setattr(kind, "cache", lambda self: kept.append(self.columns) or cache(self))
    _land(spark, f"{data_dir}/sf0.001", f"{work_dir}/landing", ["rental", "movie", "customer"], True)
    streams.run_enrichment(_stream(spark, f"{work_dir}/landing"), work_dir, ACTOR).awaitTermination()
    assert kept and not [columns for columns in kept if "value" in columns]


def test_running_counts_equal_batch(spark, data_dir, work_dir):
    source = f"{data_dir}/sf0.001"
    lines = read_table_files(spark, source, "text_lines")
    landing = f"{work_dir}/lines"
    lines.where(F.col("line_id") % 2 == 0).write.parquet(f"{landing}/a")
    schema = lines.schema
    for part in ("a", "b"):
        if part == "b":
            lines.where(F.col("line_id") % 2 == 1).write.parquet(f"{landing}/b")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing)
        streams.running_counts(stream, "value", f"{work_dir}/counts").awaitTermination()
    running = {r["word"]: r["count"] for r in streams.read_latest_counts(spark, f"{work_dir}/counts").collect()}
    batch = {r["word"]: r["count"] for r in jobs.word_count_batch(spark, source).collect()}
    assert running == batch
    total = tokenize(lines.where(F.col("value").isNotNull()), "value").count()
    assert sum(batch.values()) == total


def test_replayed_batch_reaches_consumers_once(spark, data_dir, work_dir):
    import os

    source = f"{data_dir}/sf0.001"
    landing = f"{work_dir}/landing"
    _land(spark, source, landing, ["rental", "movie", "customer"], True)
    streams.run_enrichment(_stream(spark, landing), work_dir, ACTOR).awaitTermination()
    schema = streams.read_enrichment_output(spark, work_dir, keep_position=True).schema

    def archive(batch, batch_id):
        outputs.archive(batch, f"{work_dir}/archive", batch_id=batch_id)

    def consume():
        for query in streams.fan_out(spark, work_dir, schema, {"archive": archive}, f"{work_dir}/consumers"):
            query.awaitTermination()
        return spark.read.parquet(f"{work_dir}/archive").count()

    assert consume() == streams.read_enrichment_output(spark, work_dir).count()
    commits = f"{work_dir}/checkpoint/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    # Forget that the last batch finished, as after a crash between its writes and its commit.
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")
    _land(spark, source, landing, ["rental", "movie", "customer"], False)
    streams.run_enrichment(_stream(spark, landing), work_dir, ACTOR).awaitTermination()
    streamed = streams.read_enrichment_output(spark, work_dir)
    batch = jobs.enrich_rentals_as_of(spark, source, ACTOR)
    cols = ["partition", "offset", "customer_id", "rental", "movie", "customer"]
    assert streamed.count() == batch.count() == consume()
    assert streamed.select(*cols).exceptAll(batch.select(*cols)).count() == 0


def test_chat_archive_keeps_each_update_once(spark, data_dir, work_dir):
    source = f"{data_dir}/odd"
    updates = read_table_files(spark, source, "chat_updates")
    landing = f"{work_dir}/updates"
    updates.write.parquet(f"{landing}/a")
    schema = updates.schema
    for part in ("a", "b"):
        if part == "b":
            # deliver every update again, as a retrying feed would
            updates.write.parquet(f"{landing}/b")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing)
        streams.archive_updates(stream, f"{work_dir}/archive", f"{work_dir}/ckpt").awaitTermination()
    archived = spark.read.parquet(f"{work_dir}/archive")
    assert archived.count() == updates.select("update_id").distinct().count()
    assert archived.exceptAll(updates.dropDuplicates(["update_id"])).count() == 0


def test_tap_stream_counts_records(spark, data_dir, work_dir):
    source = f"{data_dir}/sf0.001"
    stream = spark.readStream.schema(schemas.RECORD_SCHEMA).parquet(f"{source}/{{rental_records}}.parquet")
    q = streams.tap_stream(stream, f"{work_dir}/ckpt", rows=2)
    q.awaitTermination()
    counted = sum(p["observedMetrics"]["tap"]["records"] for p in q.recentProgress if p.get("observedMetrics"))
    assert counted == read_records(spark, source, "rental").count()


def test_runs_hold_every_batch_once_and_stay_few():
    for fan_in in (2, 8):
        for batches in range(1, 300):
            runs = streams.runs_of(batches, fan_in)
            held = [b for level, run in runs for b in range(run * fan_in ** level, (run + 1) * fan_in ** level)]
            assert held == list(range(batches))
            assert len(runs) <= (fan_in - 1) * (1 + sum(fan_in ** k <= batches for k in range(1, 9)))


def test_half_written_batches_do_not_reach_consumers(spark, work_dir):
    from changeflow.sinks import stored

    got = []
    for batch_id in range(3):
        spark.range(batch_id, batch_id + 1).write.parquet(f"{work_dir}/output/batch_id={batch_id}")
        if batch_id != 1:
            stored.announce(spark, f"{work_dir}/announced", batch_id)
            stored.announce(spark, f"{work_dir}/announced", batch_id)
    consumers = {"all": lambda batch, _: got.extend(r.id for r in batch.collect())}
    for expected in ([0, 2], [0, 1, 2]):
        for query in streams.fan_out(spark, work_dir, "id long", consumers, f"{work_dir}/consumers"):
            query.awaitTermination()
        assert sorted(got) == expected
        stored.announce(spark, f"{work_dir}/announced", 1)
