"""The chain from request to message, and redaction of the archive, with reruns and stops in between."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from brute import current, load, table_rows
from changeflow import jobs
from changeflow.sinks import outputs, personal, stored

FOLDERS = ["sf0.001", "odd"]
OUTPUTS = ("rentals", "topic", "messages", "contact-updates")


def held(spark, work):
    """Sorted rows of every output and of the contact table."""
    found = {o: sorted(map(str, spark.read.parquet(f"{work}/{o}/*").collect())) for o in OUTPUTS}
    return found | {"contacts": sorted(map(str, stored.latest_version(spark, f"{work}/contacts").collect()))}


@pytest.mark.parametrize("folder", FOLDERS)
def test_outreach_matches_accepted_requests(spark, data_dir, work_dir, folder):
    path = f"{data_dir}/{folder}"
    decisions = {r.request_id: r for r in jobs.accept_rental_requests(spark, path).collect()}
    movies, customers = current(load(path, "movie")), current(load(path, "customer"))
    expected = {}
    for i, r in decisions.items():
        if r.status == "accepted" and movies[r.movie_id]["main_actor"] == jobs.DEFAULT_ACTOR:
            local = (customers[r.customer_id]["twitter_handle"] or "").removeprefix("@")
            expected[i] = (r.customer_id, r.movie_id, r.start_date, r.rental_duration, f"{local}@example.com" if local else None)
    rows = jobs.outreach_from_requests(spark, path, work=work_dir).collect()
    assert {r.request_id: tuple(r)[2:] for r in rows} == expected and len(rows) == len(expected) > 0
    ids = [r.id for r in spark.read.parquet(f"{work_dir}/rentals/*").collect()]
    known = max(c["entity"] for c in load(path, "rental", topic=None) if c["entity"] is not None)
    assert len(ids) == len(set(ids)) == sum(r.status == "accepted" for r in decisions.values()) and min(ids) > known
    before = held(spark, work_dir)
    assert len(before["messages"]) == len(before["topic"]) == len(expected)
    assert len(before["contacts"]) == len({e[-1] for e in expected.values()} - {None})
    again = jobs.outreach_from_requests(spark, path, work=work_dir).collect()
    assert held(spark, work_dir) == before and sorted(again) == sorted(rows)


@pytest.mark.parametrize("stop_at", ["write_topic", "upsert_version"])
def test_a_stopped_outreach_is_finished_by_the_next_run(spark, data_dir, work_dir, monkeypatch, stop_at):
    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    path = f"{data_dir}/sf0.001"
    with monkeypatch.context() as patched:
        patched.setattr(outputs if stop_at == "write_topic" else stored, stop_at, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.outreach_from_requests(spark, path, work=work_dir)
    assert not glob.glob(f"{work_dir}/messages/*")
    rows = jobs.outreach_from_requests(spark, path, work=work_dir).collect()
    found = held(spark, work_dir)
    assert len(rows) == len(found["topic"]) == len(found["messages"]) == len({r.rental_id for r in rows})
    assert len(found["rentals"]) == sum(r["status"] == "accepted" for r in spark.read.parquet(f"{work_dir}/decisions/*").collect())


def test_later_requests_get_new_rentals_only(spark, data_dir, work_dir):
    from changeflow.plans.outreach import run_outreach

    feeds, facts = jobs._feeds(spark, f"{data_dir}/sf0.001"), spark.read.parquet(f"{data_dir}/sf0.001/fact_files.parquet")
    requests = spark.read.parquet(f"{data_dir}/sf0.001/rental_requests.parquet")
    first = run_outreach(feeds, requests.where("request_id % 3 = 0"), facts, work_dir).collect()
    both = run_outreach(feeds, requests, facts, work_dir).collect()
    assert set(first) < set(both) and len({r.rental_id for r in both}) == len(both)
    assert len(table_rows(f"{data_dir}/sf0.001", "rental_requests")) == spark.read.parquet(f"{work_dir}/decisions/*").count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_deleted_customers_are_redacted(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    changes = load(path, "customer")
    deleted = {c["entity"] for c in changes if c["entity"] is not None} - set(current(changes))
    expected = {}
    for r in jobs.enrich_rentals_as_of(spark, path).collect():
        row, gone = r.asDict(recursive=True), r.customer_id in deleted
        if gone:
            row["customer"] |= dict.fromkeys(personal.PERSONAL)
        expected[r.partition, r.offset] = row | {"redacted": gone}
    got = jobs.redact_deleted_customers(spark, path)
    assert {(r.partition, r.offset): r.asDict(recursive=True) for r in got.collect()} == expected
    assert folder == "sf0.001" or any(r["redacted"] for r in expected.values())


def files(path):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/rows/**/*.parquet", recursive=True)}


def test_redaction_rewrites_only_the_folders_of_its_customers(spark, work_dir, monkeypatch):
    # made-up people
    rows = spark.range(200).select(F.col("id").alias("customer_id"), F.struct(
        "id", F.concat(F.lit("First"), "id").alias("first_name"), F.lit("Last").alias("last_name"), F.lit("@h").alias("twitter_handle")).alias("customer"))
    personal.archive_by_customer(rows, work_dir)
    before, gone = files(work_dir), spark.createDataFrame([(7,), (7,), (999,)], "customer_id long")
    with monkeypatch.context() as patched:
        patched.setattr(personal, "_replace", lambda *a: None)
        personal.redact_customers(spark, work_dir, gone)
    assert files(work_dir) == before
    personal.redact_customers(spark, work_dir, gone)
    after = files(work_dir)
    assert len({os.path.dirname(f) for f in set(before) ^ set(after)}) == 1
    left = [n for f in glob.glob(f"{work_dir}/**/*.parquet", recursive=True) for n in pq.ParquetFile(f).read()["customer"].to_pylist()]
    assert "First7" not in {n["first_name"] for n in left} and "First8" in {n["first_name"] for n in left}
    personal.redact_customers(spark, work_dir, gone)
    assert files(work_dir) == after
    archive = personal.read_archive(spark, work_dir)
    assert archive.count() == 200 and [r.customer_id for r in archive.where("redacted").collect()] == [7]
