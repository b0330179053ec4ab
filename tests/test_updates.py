"""Column updates, the change chain and rental demand against a plain-Python reading of the shipped tables."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from brute import current, enrich, load, raw
from changeflow import jobs
from changeflow.operators import tables
from changeflow.plans import shop

FOLDERS = ["sf0.001", "odd"]
DAY_MS = 86_400_000


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def at(change):
    return change["timestamp"].replace(tzinfo=timezone.utc)


def in_order(changes):
    return sorted(changes, key=lambda c: (c["partition"], c["offset"]))


def rows_by_id(df):
    return {r["id"]: r.asDict() for r in df.collect()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_column_updates_equal_a_replay(spark, data_dir, folder):
    movies = load(f"{data_dir}/{folder}", "movie")
    cut = utc("2026-03-01")
    expected = {i: dict(r) for i, r in current([c for c in movies if at(c) < cut]).items()}
    for c in in_order(movies):
        if at(c) >= cut and c["op"] == "u" and c["row"] and c["entity"] in expected:
            for name in ("main_actor", "title", "year"):
                if (c["before"] or {}).get(name) != c["row"][name]:
                    expected[c["entity"]][name] = c["row"][name]
    assert rows_by_id(jobs.run_column_updates(spark, f"{data_dir}/{folder}")) == expected


def test_each_column_keeps_its_last_writer(spark):
    movie = "struct<id: long, main_actor: string, title: string, year: int>"
    table = spark.createDataFrame([(1, "a", "t", 1990), (2, "b", "u", 1991)], "id long, main_actor string, title string, year int")
    updates = spark.createDataFrame([
        (1, 0, 5, (1, "late", "ignored", None), ["main_actor"]), (1, 0, 3, (1, "early", None, 7), ["main_actor", "title"]),
        (1, 0, 4, (1, "ignored", "ignored", 8), []), (3, 0, 6, (3, "x", "x", 1), ["title"])],
        f"entity_id long, partition int, offset long, row {movie}, changed array<string>")
    once = tables.apply_column_updates(table, updates, "movie")
    assert {tuple(r) for r in once.collect()} == {(1, "late", None, 1990), (2, "b", "u", 1991)}
    assert {tuple(r) for r in tables.apply_column_updates(once, updates, "movie").collect()} == {tuple(r) for r in once.collect()}


@pytest.mark.parametrize("folder, day", [("odd", "2026-03-19"), ("odd", "2026-02-12"), ("sf0.001", "2026-02-12")])
def test_script_updates_are_undone_unless_changed_since(spark, data_dir, folder, day):
    movies = load(f"{data_dir}/{folder}", "movie")
    now, first, last = current(movies), {}, {}
    since, until = f"{day} 09:00:00", f"{day} 09:10:00"
    for c in in_order(movies):
        if utc(since) <= at(c) < utc(until) and c["op"] == "u" and c["before"] and c["row"]:
            first.setdefault(c["entity"], c["before"])
            last[c["entity"]] = c["row"]
    expected = set()
    for i, old in first.items():
        for name in ("main_actor", "title", "year"):
            if old[name] != last[i][name]:
                status = "deleted" if i not in now else "undone" if now[i][name] == last[i][name] else "overwritten"
                expected.add((i, name, *(None if v is None else str(v) for v in (old[name], last[i][name])), status))
                if status == "undone":
                    now[i] = {**now[i], name: old[name]}
    done = jobs.undo_script_updates(spark, f"{data_dir}/{folder}", since, until)
    assert {tuple(r) for r in done.collect()} == expected
    assert expected and {e[4] for e in expected} <= {"undone", "overwritten", "deleted"}
    table = jobs.fold_latest_table(spark, f"{data_dir}/{folder}")
    assert rows_by_id(shop.undo_updates(table, done)) == now


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("span", [7, 10_000])
def test_change_chain(spark, data_dir, folder, span, monkeypatch):
    monkeypatch.setattr(tables.previous_rows, "__defaults__", (span,))
    expected = defaultdict(Counter)
    for table in ("rental", "movie", "customer"):
        kept = {}
        for r in raw(f"{data_dir}/{folder}", table):
            same = (r["topic"], r["partition"], r["key"], r["value"])
            kept[same] = min(kept.get(same, r["offset"]), r["offset"])
        states = {}
        for c in in_order(load(f"{data_dir}/{folder}", table)):
            record = next_record(data_dir, folder, table, c)
            if c["entity"] is None or kept[record] != c["offset"]:
                continue
            is_first, state = c["entity"] not in states, states.get(c["entity"])
            states[c["entity"]] = c["row"]
            if c["op"] is None or (is_first and c["snapshot"]):
                continue
            wanted = c["row"] if c["snapshot"] else c["before"]
            counts = expected[table, c["op"]]
            counts["checked"] += 1
            counts["unseen"] += wanted is not None and state is None
            counts["unexpected"] += wanted is None and state is not None
            counts["differing"] += wanted is not None and state is not None and wanted != state
    got = {(r.source_table, r.op): (r.checked, r.unseen, r.unexpected, r.differing)
           for r in jobs.audit_change_chain(spark, f"{data_dir}/{folder}").collect()}
    assert got == {k: tuple(c[n] for n in ("checked", "unseen", "unexpected", "differing")) for k, c in expected.items()}


_RECORDS = {}


def next_record(data_dir, folder, table, change):
    """The record behind a decoded change, as what makes two deliveries the same."""
    place = (folder, table)
    if place not in _RECORDS:
        _RECORDS[place] = {(r["topic"], r["partition"], r["offset"]): (r["topic"], r["partition"], r["key"], r["value"])
                           for r in raw(f"{data_dir}/{folder}", table)}
    return _RECORDS[place][change["topic"], change["partition"], change["offset"]]


@pytest.mark.parametrize("folder", FOLDERS)
def test_peak_copies_equal_counting_at_every_start(spark, data_dir, folder):
    out = defaultdict(list)
    for r in current(load(f"{data_dir}/{folder}", "rental")).values():
        if r["movie_id"] is not None and r["start_date"] is not None and (r["rental_duration"] or 0) >= 1:
            out[r["movie_id"]].append((r["start_date"], r["start_date"] + r["rental_duration"] * DAY_MS))
    expected = {}
    for movie, spans in out.items():
        counts = {start: sum(a <= start < b for a, b in spans) for start, _ in spans}
        peak = max(counts.values())
        expected[movie] = (len(spans), peak, min(s for s, n in counts.items() if n == peak))
    got = jobs.peak_copies_per_movie(spark, f"{data_dir}/{folder}").select("movie_id", "rentals", "peak", F.unix_millis("peak_at"))
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == expected


def monday(ms):
    day = (datetime(1970, 1, 1) + timedelta(milliseconds=ms)).date()
    return day - timedelta(days=day.weekday())


@pytest.mark.parametrize("folder", FOLDERS)
def test_actors_by_week_and_outreach_effect(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    rentals, movies = current(load(path, "rental")), current(load(path, "movie"))
    counts, people = defaultdict(Counter), defaultdict(set)
    for r in rentals.values():
        actor = movies.get(r["movie_id"], {}).get("main_actor")
        if r["start_date"] is not None and actor is not None:
            counts[monday(r["start_date"])][actor] += 1
            people[monday(r["start_date"]), actor] |= {r["customer_id"]} - {None}
    expected = {(w, a, n, len(people[w, a]), 1 + sum(m > n for m in c.values())) for w, c in counts.items() for a, n in c.items()}
    assert {tuple(r) for r in jobs.rank_actors_weekly(spark, path).select("week", "main_actor", "rentals", "customers", "rank").collect()} == expected

    contacted = {v[1] for v in enrich(path, jobs.DEFAULT_ACTOR, "as_of").values()}
    starts, effect = defaultdict(list), defaultdict(lambda: [0, set(), 0])
    rows = [r for r in rentals.values() if r["customer_id"] is not None and r["start_date"] is not None]
    for r in rows:
        starts[r["customer_id"]].append(r["start_date"])
    for r in rows:
        e = effect[monday(r["start_date"]), r["id"] in contacted]
        e[0] += 1
        e[1].add(r["customer_id"])
        e[2] += any(0 < s - r["start_date"] <= 14 * DAY_MS for s in starts[r["customer_id"]])
    got = {(r.week, r.contacted): (r.rentals, r.customers, r.returned) for r in jobs.measure_outreach_effect(spark, path).collect()}
    assert got == {k: (n, len(c), back) for k, (n, c, back) in effect.items()}


def test_rows_are_numbered_once_beside_other_columns(spark):
    rows = spark.range(1_200_000).select(F.xxhash64("id").alias("id"), F.lit("text").alias("payload"))
    numbered = tables.number_rows(rows, ["id"])
    assert numbered.columns == ["id", "payload", "_row_number"]
    found = numbered.agg(F.countDistinct("_row_number"), F.min("_row_number"), F.max("_row_number")).first()
    assert tuple(found) == (1_200_000, 1, 1_200_000)
