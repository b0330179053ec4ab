"""Delivery and record-level jobs against a plain-Python reading of the shipped tables."""

import json
import struct
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from brute import has_pos, in_force, load, raw, versions
from changeflow import jobs
from changeflow.plans import rentals
from changeflow.plans.rentals import ShopFeeds
from changeflow.sinks.outputs import tap
from changeflow.sources.records import read_log_dump, read_records

FOLDERS = ["sf0.001", "odd"]
ACTOR = "Valder Krossmann"


def _rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def _as_of(path):
    """(partition, offset) -> (position, rental row, movie, customer) of the as-of rows."""
    vm, vc = versions(load(path, "movie")), versions(load(path, "customer"))
    out = {}
    for r in load(path, "rental"):
        row = r["row"]
        if row is None or not has_pos(r):
            continue
        pos = (r["file"], r["pos"], r["row_no"])
        m, c = in_force(vm, row["movie_id"], pos), in_force(vc, row["customer_id"], pos)
        if m and c and m["main_actor"] == ACTOR:
            out[(r["partition"], r["offset"])] = (pos, row, m, c)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_compact_contacts_and_outbox(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    rows = _as_of(path)
    order = sorted(rows, key=lambda k: (rows[k][0], k))
    last = {}
    for k in order:
        last[rows[k][1]["customer_id"]] = k
    got = {r["customer_id"]: (r["partition"], r["offset"]) for r in _rows(jobs.compact_enriched_topic(spark, path))}
    assert got == last
    contacts = {}
    for k in order:
        c = rows[k][3]
        h = c["twitter_handle"]
        if h in (None, "", "@"):
            continue
        email = (h[1:] if h.startswith("@") else h) + "@example.com"
        contacts[email] = (c["id"], rows[k][1]["id"])
    got = {r["email"]: (r["customer_id"], r["last_rental_id"]) for r in _rows(jobs.upsert_crm_contacts(spark, path))}
    assert got == contacts
    outbox = _rows(jobs.deliver_fact_notifications(spark, path, chat_id=-5))
    assert {r["message_id"] for r in outbox} == {f"{p}-{o}" for p, o in rows}
    assert all(r["text"].startswith("Le saviez vous? ") and r["chat_id"] == -5 for r in outbox)


@pytest.mark.parametrize("folder", FOLDERS)
def test_encoded_records_round_trip(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    enriched = rentals.enrich_as_of(ShopFeeds.load(spark, path))
    encoded = rentals.encode_enriched(enriched)
    for r in _rows(encoded):
        assert len(r["key"]) == 4
    decoded = encoded.join(enriched, ["partition", "offset"]).select(
        "customer_id", "key", F.from_json("value", "rental " + enriched.schema["rental"].dataType.simpleString()
                                           + ", movie " + enriched.schema["movie"].dataType.simpleString()
                                           + ", customer " + enriched.schema["customer"].dataType.simpleString())
        .alias("v"), "rental", "movie", "customer")
    for r in decoded.collect():
        assert struct.unpack(">I", bytes(r["key"]))[0] == r["customer_id"] & 0xFFFFFFFF
        assert r["v"]["rental"] == r["rental"] and r["v"]["movie"] == r["movie"] and r["v"]["customer"] == r["customer"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_db_lookup(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    vm, vc = versions(load(path, "movie")), versions(load(path, "customer"))
    expected = {}
    for r in load(path, "rental"):
        if not r["envelope"] or r["row"] is None:
            continue
        pos = (r["file"], r["pos"], r["row_no"])
        m = in_force(vm, r["row"]["movie_id"], pos) if has_pos(r) else None
        c = in_force(vc, r["row"]["customer_id"], pos) if has_pos(r) else None
        route = "match" if m is not None and m["main_actor"] == ACTOR else "other"
        expected[(r["partition"], r["offset"])] = (route, (m or {}).get("id"), (c or {}).get("id"))
    got = {}
    for r in _rows(jobs.enrich_rentals_db_lookup(spark, path)):
        got[(r["partition"], r["offset"])] = (r["route"], (r["movie"] or {}).get("id"), (r["customer"] or {}).get("id"))
        if r["route"] == "match":
            body = json.loads(r["body"])
            assert body["id"] == r["id"] and "\n" in r["body"] and "customer" in body
        else:
            assert r["body"] is None
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_capture_lag_and_start_times(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    lags = {}
    for table in ("rental", "movie", "customer"):
        for r in load(path, table, topic=None):
            if not r["envelope"] or r["op"] not in ("c", "u", "d") or r["snapshot"] or r["source_ms"] is None:
                continue
            ts = r["timestamp"]
            ms = int(ts.replace(tzinfo=timezone.utc).timestamp() * 1_000_000) // 1000 if ts.tzinfo is None else \
                int(ts.timestamp() * 1_000_000) // 1000
            day = datetime.fromtimestamp(r["source_ms"] // 1000, tz=timezone.utc).date()
            lags.setdefault((r["table"], day), []).append(ms - r["source_ms"])
    got = {(r["source_table"], r["day"]): (r["records"], r["min_lag_ms"], r["max_lag_ms"])
           for r in _rows(jobs.capture_lag_daily(spark, path))}
    assert got == {k: (len(v), min(v), max(v)) for k, v in lags.items()}
    per_table = {}
    for (table, _), v in lags.items():
        per_table.setdefault(table, []).extend(v)
    for r in _rows(jobs.capture_lag_percentiles(spark, path)):
        values = sorted(per_table[r["source_table"]])
        n = len(values)
        assert r["records"] == n
        for p, got_p in ((0.5, r["p50_ms"]), (0.95, r["p95_ms"]), (0.99, r["p99_ms"])):
            import math
            lo = values[min(max(math.ceil((p - 0.01) * n), 1), n) - 1]
            hi = values[min(max(math.ceil((p + 0.01) * n), 1), n) - 1]
            assert lo <= got_p <= hi
    starts = {}
    for r in load(path, "rental"):
        src = r["raw"]
        image = (src.get("after") if r["envelope"] else src) if isinstance(src, dict) else None
        if not isinstance(image, dict) or image.get("start_date") is None:
            continue
        starts[(r["partition"], r["offset"])] = int(str(image["start_date"]).strip())
    got = {(r["partition"], r["offset"]): r["start_ms"] for r in _rows(jobs.convert_timestamps(spark, path))}
    assert got == starts


@pytest.mark.parametrize("folder", FOLDERS)
def test_paths_dump_tap_and_offsets(spark, data_dir, folder, work_dir):
    path = f"{data_dir}/{folder}"
    recs = {(r["topic"], r["partition"], r["offset"]): r for r in raw(path, "rental")}
    got = {(r["topic"], r["partition"], r["offset"], r["path"]): r["value"] for r in _rows(jobs.extract_json_paths(spark, path))}
    assert len(got) == 3 * len(recs)
    for (t, p, o), r in list(recs.items())[:200]:
        try:
            obj = json.loads(r["value"]) if r["value"] is not None else None
        except ValueError:
            obj = None
        payload = obj.get("payload") if isinstance(obj, dict) else None
        op = payload.get("op") if isinstance(payload, dict) else None
        assert got[(t, p, o, "$.payload.op")] == op
    passed, seen = tap(read_records(spark, path, "rental"), 5, show=lambda _: None)
    assert passed.count() == len(raw(path, "rental"))
    assert seen.get["records"] == len(raw(path, "rental"))
    first = min((r["partition"], r["offset"]) for r in recs.values() if r["topic"] == "shopdb.inventory.rental")
    start = {("shopdb.inventory.rental", first[0]): first[1] + 3}
    got = _rows(jobs.read_change_topics(spark, path, start=start))
    expected = [k for k in recs if k[0] == "shopdb.inventory.rental" and (k[1] != first[0] or k[2] >= first[1] + 3)]
    assert sorted((r["topic"], r["partition"], r["offset"]) for r in got) == sorted(expected)
    dump = f"{work_dir}/dump.txt"
    lines = []
    movie = {(r["partition"], r["offset"]): r for r in raw(path, "movie")}
    for k in sorted(movie):
        r = movie[k]
        lines.append(f"{r['key'] or ''}\t{r['value'] or ''}")
    with open(dump, "w") as f:
        f.write("\n".join(lines) + "\n")
    loaded = sorted(_rows(read_log_dump(spark, dump, "shopdb.inventory.movie", "movie")), key=lambda r: r["line_no"])
    assert [r["line_no"] for r in loaded] == list(range(1, len(lines) + 1))
    for r, k in zip(loaded, sorted(movie)):
        assert r["value"] == movie[k]["value"]
