"""Operators of the public surface on small made-up inputs."""

import json
import os
import time

import pytest
from pyspark.sql import functions as F

from changeflow import schemas
from changeflow.functions.json import decode_keys
from changeflow.functions.text import render
from changeflow.functions.time import to_epoch
from changeflow.operators import joins
from changeflow.operators.transforms import embed, rekey
from changeflow.plans import notify, shop
from changeflow.sinks import outputs
from changeflow.sources.records import kafka_options, read_messages, read_topics
from records import envelope, key, records


def test_keys_rekey_embed_render(spark):
    df = spark.createDataFrame([('{"payload":{"id":3}}', 7, "x")], "key string, movie_id long, t string")
    assert decode_keys(df).first()["id"] == 3
    assert rekey(df, F.col("movie_id")).first()["key"] == 7
    nested = spark.createDataFrame([((1, 2), (9,))], "rental struct<id:int,d:int>, movie struct<id:int>")
    assert embed(nested, "rental", ["movie"]).columns == ["id", "d", "movie"]
    assert df.select(render("Le saviez vous? %s", F.col("t"))).first()[0] == "Le saviez vous? x"
    ts = spark.createDataFrame([(1558108932000,)], "ms long").select(F.timestamp_millis("ms").alias("ts"))
    assert ts.select(to_epoch(F.col("ts"))).first()[0] == 1558108932000


def test_tombstone_join_and_reference_split(spark):
    events = spark.createDataFrame(
        [(1, "UPSERT", (1, 5), 5), (2, "DELETE", None, None), (3, "UPSERT", (3, 8), 8)],
        "rid long, event_type string, rental struct<id:long,movie_id:long>, movie_id long")
    movies = spark.createDataFrame([(5, "A")], "id long, main_actor string")
    out = {r["key"]: r["value"] for r in
           joins.enrich_or_tombstone(events, movies, "movie_id", "movie", "rid", "rental").collect()}
    assert out[2] is None and out[1]["movie"]["main_actor"] == "A" and out[3]["movie"] is None
    good, bad = joins.split_references(events.select("rid", "movie_id"), {"movie_id": movies})
    assert [r["rid"] for r in good.collect()] == [1] and sorted(r["rid"] for r in bad.collect()) == [2, 3]


def test_upsert_append_and_topic_folder(spark, work_dir):
    stored = spark.createDataFrame([("a@x", 1), ("b@x", 2)], "email string, customer_id long")
    updates = spark.createDataFrame([("b@x", 3), ("c@x", 4)], "email string, customer_id long")
    merged = outputs.upsert_by_key(stored, updates, "email")
    assert sorted(tuple(r) for r in merged.collect()) == [("a@x", 1), ("b@x", 3), ("c@x", 4)]
    again = outputs.upsert_by_key(merged, updates, "email")
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in merged.collect())
    decisions = spark.createDataFrame(
        [(1, "accepted", 101, 7, 3, 1558108932000, 7), (2, "rejected", None, 7, 3, None, None)],
        "request_id long, status string, rental_id long, customer_id long, movie_id long, start_ms long, "
        "rental_duration int").withColumn("start_date", F.timestamp_millis("start_ms"))
    rows = shop.accepted_rentals(decisions)
    shop.append_rows(rows, f"{work_dir}/rentals")
    assert [tuple(r) for r in spark.read.parquet(f"{work_dir}/rentals").collect()] == [(101, 7, 1558108932000, 7, 3)]
    published = spark.createDataFrame([(b"\x00\x00\x00\x07", "{}")], "key binary, value string")
    outputs.write_topic(published, "out.topic", f"{work_dir}/topic")
    assert spark.read.parquet(f"{work_dir}/topic").first()["topic"] == "out.topic"


def test_delivery_sends_every_row_once_per_attempt(spark, work_dir):
    box = spark.createDataFrame([(f"0-{i}", -1, "hi") for i in range(20)], "message_id string, chat_id long, text string")
    folder = f"{work_dir}/sent"
    os.makedirs(folder)

    def factory():
        import json as _json
        import uuid as _uuid

        class FileClient:
            def __init__(self):
                self.path = f"{folder}/{_uuid.uuid4().hex}.jsonl"
                self.out = open(self.path, "w")

            def send(self, row):
                self.out.write(_json.dumps(row) + "\n")

            def close(self):
                self.out.close()

        return FileClient()

    outputs.deliver(box.repartition(3), factory)
    sent = [json.loads(line) for name in os.listdir(folder) for line in open(f"{folder}/{name}")]
    assert sorted(m["message_id"] for m in sent) == sorted(f"0-{i}" for i in range(20))


def test_catalog_failures_and_sources(spark, work_dir):
    files = spark.createDataFrame([("ok.json", '[{"id":"1","fact":"f","vote":3}]'), ("bad.json", '[{"id":')],
                                  "file_name string, body string")
    assert [r["file_name"] for r in notify.failed_catalog_files(files).collect()] == ["bad.json"]
    assert notify.fact_catalog(files).first()["vote"] == "3"
    recs = records(spark, [(key(1), envelope({"id": 1}), 0, 0), (key(2), envelope({"id": 2}), 0, 1)])
    recs.write.parquet(f"{work_dir}/topic")
    got = read_topics(spark, ["shopdb.inventory.movie"], f"{work_dir}/topic", start={("shopdb.inventory.movie", 0): 1})
    assert [r["offset"] for r in got.collect()] == [1]
    stream = read_topics(spark, ["shopdb.inventory.movie"], f"{work_dir}/topic", stream=True)
    assert stream.isStreaming
    newest = read_topics(spark, ["shopdb.inventory.movie"], f"{work_dir}/topic", start="latest", stream=True)
    time.sleep(1.1)
    records(spark, [(key(3), envelope({"id": 3}), 0, 2)]).write.mode("append").parquet(f"{work_dir}/topic")
    query = (newest.writeStream.format("memory").queryName("newest").trigger(availableNow=True)
             .option("checkpointLocation", f"{work_dir}/newest").start())
    query.awaitTermination()
    assert [r["offset"] for r in spark.table("newest").collect()] == [2]
    messages = read_messages(spark, f"{work_dir}/topic", schema=schemas.RECORD_SCHEMA)
    assert messages.isStreaming


def test_catalog_elements_that_are_not_objects(spark):
    files = spark.createDataFrame([("mixed.json", '\n[{"id":"1"}, 7]\n'), ("trailing.json", '[{"id":"1"}] x')],
                                  "file_name string, body string")
    assert [(r["position"], r["id"]) for r in notify.fact_catalog(files).orderBy("position").collect()] == [(0, "1"), (1, None)]
    assert [r["file_name"] for r in notify.failed_catalog_files(files).collect()] == ["trailing.json"]


def test_kafka_start_offsets_name_every_partition():
    options = kafka_options("broker:9092", ["a", "b"], {("a", 1): 7}, partition_counts={"a": 3, "b": 1})
    assert json.loads(options["startingOffsets"]) == {"a": {"0": -2, "1": 7, "2": -2}, "b": {"0": -2}}
    with pytest.raises(ValueError, match="topic b"):
        kafka_options("broker:9092", ["a", "b"], {("a", 0): 7})


def test_enrich_from_an_in_process_database(spark):
    import uuid

    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    spark.createDataFrame([(5, "A"), (6, "B")], "ID long, MAIN_ACTOR string").write.jdbc(url, "MOVIE", properties=props)
    events = spark.createDataFrame([(1, 5), (2, 9)], "rid long, movie_id long")
    out = joins.enrich_from_db(events, spark, url, "MOVIE", "movie_id", "movie", props, key="ID", partition_by="ID",
                               num_partitions=2)
    got = {r["rid"]: r["movie"]["MAIN_ACTOR"] if r["movie"] else None for r in out.collect()}
    assert got == {1: "A", 2: None}
