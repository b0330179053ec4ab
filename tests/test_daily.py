"""Reminders and changes of the enriched view, against a replay of the log day by day."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from brute import current, load, raw
from changeflow import jobs
from changeflow.plans import daily
from changeflow.sinks import stored

FOLDERS = ["sf0.001", "odd"]


def day_of(moment):
    return moment.replace(tzinfo=timezone.utc).date()


def reminders_by_replay(path):
    changes = load(path, "rental")
    days = [day_of(r["timestamp"]) for r in raw(path, "rental") if r["topic"] == "shopdb.inventory.rental"]
    expected, day = set(), min(days) + timedelta(days=1)
    while day <= max(days):
        for row in current([c for c in changes if day_of(c["timestamp"]) < day]).values():
            if row["start_date"] is not None and row["rental_duration"] is not None:
                due = datetime(1970, 1, 1) + timedelta(milliseconds=row["start_date"], days=row["rental_duration"])
                if due.date() == day:
                    expected.add((day, row["id"], due, row["customer_id"], row["movie_id"]))
        day += timedelta(days=1)
    return expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_reminders_equal_a_daily_replay(spark, data_dir, work_dir, folder):
    path = f"{data_dir}/{folder}"
    rows = [tuple(r) for r in jobs.remind_due_rentals(spark, path, work=work_dir).collect()]
    assert set(rows) == reminders_by_replay(path) and len(rows) == len(set(rows)) > 0
    assert sorted(map(tuple, jobs.remind_due_rentals(spark, path, work=work_dir).collect()), key=str) == sorted(rows, key=str)
    messages = spark.read.parquet(f"{work_dir}/messages/*")
    assert messages.count() == messages.select("message_id").distinct().count() == len(rows)


def test_prolonged_deleted_and_late_rentals(spark):
    row = "struct<id: long, rental_duration: int, start_date: long, customer_id: long, movie_id: long>"
    day = 86_400_000

    def change(rental, offset, arrived, duration):
        return rental, 0, offset, datetime(1970, 1, 1 + arrived, 12), None if duration is None else (rental, duration, day, 7, 8)

    changes = spark.createDataFrame([
        change(1, 0, 1, 3), change(1, 1, 2, 5), change(1, 1, 2, 5),  # prolonged in time, with a repeated record
        change(2, 2, 1, 2), change(2, 3, 3, 4),  # prolonged on the day it was due
        change(3, 4, 1, 3), change(3, 5, 2, None),  # deleted
        change(4, 6, 5, 2),  # arrived too late
    ], f"entity_id long, partition int, offset long, timestamp timestamp, row {row}")
    for span in (1, 2, 10_000):
        got = sorted((r.rental_id, r.due_day.day - 1) for r in daily.due_reminders(changes, span).collect())
        assert got == [(1, 6), (2, 3), (2, 5)]


def view_by_replay(path):
    changes = {t: load(path, t) for t in ("rental", "movie", "customer")}
    days = sorted({day_of(c["timestamp"]) for t in changes.values() for c in t})
    view, expected = {}, {}
    for day in days:
        rentals, movies, customers = (
            {r["id"]: r for r in current([c for c in changes[t] if day_of(c["timestamp"]) <= day]).values()} for t in changes)
        now = {i: (r, movies[r["movie_id"]], customers[r["customer_id"]]) for i, r in rentals.items()
               if r["customer_id"] in customers and movies.get(r["movie_id"], {}).get("main_actor") == jobs.DEFAULT_ACTOR}
        for i in now.keys() | view.keys():
            if now.get(i) != view.get(i):
                expected[day, i] = ("d" if i not in now else "u" if i in view else "c", *now.get(i, (None,) * 3))
        view = now
    return expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_view_changes_equal_a_daily_replay(spark, data_dir, work_dir, folder):
    path = f"{data_dir}/{folder}"
    rows = jobs.maintain_enriched_view(spark, path, work=work_dir).collect()
    got = {(r.day, r.rental_id): (r.op, *[p and p.asDict() for p in (r.rental, r.movie, r.customer)]) for r in rows}
    assert got == view_by_replay(path) and len(got) == len(rows) > 0
    view = {r.rental.id for r in stored.read_parts(spark, f"{work_dir}/view").collect()}
    assert len(view) == sum({"c": 1, "d": -1, "u": 0}[r.op] for r in rows)
    assert jobs.maintain_enriched_view(spark, path, work=work_dir).count() == len(rows)
    assert spark.read.parquet(f"{work_dir}/topic/*").count() == len(rows)


def test_later_runs_add_only_later_days(spark, work_dir):
    days = spark.sql("select date_add(date'2026-01-01', cast(id as int)) day, id from range(10)")
    for last in ("2026-01-04", "2026-01-04", "2026-01-09"):
        rows = stored.add_days(days.withColumn("run", F.lit(last)), work_dir, "day", datetime.fromisoformat(last).date())
    assert {(r.id, r.run) for r in rows.collect()} == {(i, "2026-01-04" if i < 4 else "2026-01-09") for i in range(9)}
