"""Table and record jobs against a plain-Python reading of the shipped tables."""

import json
import math
from datetime import datetime, timezone

import pytest

from brute import (COLUMNS, current, decode, event_type, has_pos, in_force, key_id, load, raw, table_rows,
                   versions)
from changeflow import jobs
from changeflow.plans import shop

FOLDERS = ["sf0.001", "odd"]


def _path(data_dir, folder):
    return f"{data_dir}/{folder}"


def _rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_change_values(spark, data_dir, folder):
    path = _path(data_dir, folder)
    got = {(r["partition"], r["offset"]): r for r in _rows(jobs.decode_change_values(spark, path, "movie"))}
    expected = {(c["partition"], c["offset"]): c for c in load(path, "movie")}
    assert set(got) == set(expected)
    for k, c in expected.items():
        g = got[k]
        assert (g["id"], g["op"], g["ts_ms"], g["file"], g["pos"], g["row_no"], g["snapshot"]) == \
            (c["id"], c["op"], c["ts_ms"], c["file"], c["pos"], c["row_no"], c["snapshot"] if c["envelope"] else None)
        assert g["row"] == c["row"] and g["before"] == c["before"]
        assert g["event_type"] == event_type(c)


@pytest.mark.parametrize("folder", FOLDERS)
def test_record_keys_and_census(spark, data_dir, folder):
    path = _path(data_dir, folder)
    recs = raw(path, "rental")
    expected = {(r["topic"], r["partition"], r["offset"]): key_id(r["key"]) for r in recs}
    got = {(r["topic"], r["partition"], r["offset"]): r["id"] for r in _rows(jobs.decode_record_keys(spark, path))}
    assert got == expected
    distinct = {(r["topic"], r["partition"], r["offset"]): r for r in recs}
    census = {}
    for r in distinct.values():
        d = decode(r, "rental")
        form = "malformed" if d is None else d["form"]
        version = (d["version"] if d is not None and d["envelope"] else None) or "none"
        k = (r["topic"], version, form)
        n, lo, hi = census.get(k, (0, r["timestamp"], r["timestamp"]))
        census[k] = (n + 1, min(lo, r["timestamp"]), max(hi, r["timestamp"]))
    got = {(r["topic"], r["version"], r["form"]): (r["records"], r["first_seen"], r["last_seen"])
           for r in _rows(jobs.change_format_census(spark, path))}
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in census.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_rejects_and_unknown_columns(spark, data_dir, folder):
    path = _path(data_dir, folder)
    recs = {(r["topic"], r["partition"], r["offset"]): r for r in raw(path, "rental")
            if r["topic"] == "shopdb.inventory.rental"}
    known = set(COLUMNS["rental"])
    malformed, unknown = set(), {}
    for k, r in recs.items():
        d = decode(r, "rental")
        if d is None:
            malformed.add(k)
            continue
        images = []
        if d["form"] == "flat":
            images.append(set(d["raw"]) - {"_eventType"})
        elif d["envelope"]:
            images += [set(d["raw"].get(x) or {}) for x in ("after", "before")]
        fields = set().union(*images) - known if images else set()
        for f in fields:
            unknown.setdefault(f, set()).add(k)
    loose = {(r["topic"], r["partition"], r["offset"]): r["reason"]
             for r in _rows(jobs.split_rejected_changes(spark, path, "rental"))}
    assert loose == {k: "malformed" for k in malformed}
    strict = {(r["topic"], r["partition"], r["offset"]): r["reason"]
              for r in _rows(jobs.split_rejected_changes(spark, path, "rental", strict=True))}
    expected = {k: "malformed" for k in malformed}
    for keys in unknown.values():
        expected.update({k: "unknown_field" for k in keys})
    assert strict == expected
    got = {r["field"]: r["records"] for r in _rows(jobs.detect_unknown_columns(spark, path, "rental"))}
    assert got == {f: len(keys) for f, keys in unknown.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_route_topics(spark, data_dir, folder):
    path = _path(data_dir, folder)
    expected = {}
    for r in raw(path, "rental"):
        d = decode(r, "rental")
        if d is None:
            continue
        k = (r["topic"], r["partition"], r["offset"])
        if d["envelope"] and d["db"] is not None:
            if d["db"] == "inventory":
                expected[k] = f"shopdb.{d['db']}.{d['table']}"
        else:
            parts = r["topic"].split(".")
            if len(parts) == 3 and parts[0] == "shopdb" and parts[1] == "inventory":
                expected[k] = r["topic"]
    got = {(r["topic"], r["partition"], r["offset"]): r["route_topic"]
           for r in _rows(jobs.route_change_topics(spark, path))}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_version_history(spark, data_dir, folder):
    path = _path(data_dir, folder)
    by_id = versions(load(path, "movie"))
    expected = {}
    for i, vs in by_id.items():
        for n, (pos, row) in enumerate(vs):
            nxt = vs[n + 1][0] if n + 1 < len(vs) else (None, None, None)
            expected[(i,) + pos] = (row is None, (row or {}).get("title"), nxt)
    got = {(r["id"], r["file"], r["pos"], r["row_no"]): (r["is_delete"], r["title"],
                                                         (r["next_file"], r["next_pos"], r["next_row_no"]))
           for r in _rows(jobs.dimension_version_history(spark, path))}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_diff_apply_and_snapshot_round_trips(spark, data_dir, folder):
    from changeflow.operators import tables
    from changeflow.plans.rentals import ShopFeeds
    path = _path(data_dir, folder)
    feeds = ShopFeeds.load(spark, path)
    changes = feeds.changes("movie")
    cut_old, cut_new = ("mysql-bin.000020", 0, 0), ("mysql-bin.000045", 0, 0)
    old = tables.latest_table(shop._before_cut(changes, cut_old), "movie")
    new = tables.latest_table(shop._before_cut(changes, cut_new), "movie")
    diff = jobs.diff_table_versions(spark, path, cut_old, cut_new)
    as_changes = diff.selectExpr("id AS entity_id", "after AS row", "0 AS partition", "0L AS offset")
    applied = tables.apply_changes(old, as_changes, "movie")
    assert sorted(_rows(applied), key=lambda r: r["id"]) == sorted(_rows(new), key=lambda r: r["id"])
    folded = sorted(_rows(jobs.fold_latest_table(spark, path)), key=lambda r: r["id"])
    assert sorted(_rows(jobs.apply_changes_to_table(spark, path)), key=lambda r: r["id"]) == folded
    snap = tables.snapshot_as_changes(jobs.snapshot_to_changes(spark, path))
    assert sorted(_rows(tables.latest_table(snap, "movie")), key=lambda r: r["id"]) == folded


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("keep_deleted", [False, True])
def test_rekey_by_customer(spark, data_dir, folder, keep_deleted):
    path = _path(data_dir, folder)
    changes = load(path, "rental")
    if keep_deleted:
        rows = [((c["timestamp"], c["partition"], c["offset"]), c["row"]) for c in changes if c["row"] is not None]
    else:
        last = {}
        for c in changes:
            if c["entity"] is None:
                continue
            k = (c["partition"], c["offset"])
            if c["entity"] not in last or k > last[c["entity"]][0]:
                last[c["entity"]] = (k, (c["timestamp"], c["partition"], c["offset"]), c["row"])
        rows = [(o, row) for _, o, row in last.values() if row is not None]
    expected = {}
    for o, row in rows:
        cid = row["customer_id"]
        if cid is None:
            continue
        if cid not in expected or o > expected[cid][0]:
            expected[cid] = (o, row)
    got = {r["customer_id"]: r["rental"] for r in _rows(jobs.rekey_table_by_field(spark, path, keep_deleted=keep_deleted))}
    assert got == {k: v[1] for k, v in expected.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_current_table_jobs(spark, data_dir, folder):
    path = _path(data_dir, folder)
    movies = load(path, "movie")
    customers = load(path, "customer")
    rentals = current(load(path, "rental"))
    cm, cc = current(movies), current(customers)
    seen_m = {c["entity"] for c in movies if c["entity"] is not None}
    seen_c = {c["entity"] for c in customers if c["entity"] is not None}

    def state(i, cur, seen):
        return "current" if i in cur else ("deleted" if i in seen else "never")

    orphans = {r["id"]: (state(r["movie_id"], cm, seen_m), state(r["customer_id"], cc, seen_c))
               for r in rentals.values()}
    orphans = {k: v for k, v in orphans.items() if v != ("current", "current")}
    got = {r["rental_id"]: (r["movie_state"], r["customer_state"]) for r in _rows(jobs.orphan_rental_references(spark, path))}
    assert got == orphans

    kids = {cid: [] for cid in cc}
    for r in rentals.values():
        if r["customer_id"] in kids:
            kids[r["customer_id"]].append({k: r[k] for k in ("id", "rental_duration", "start_date", "movie_id")})
    got = {r["customer_id"]: r["rentals"] for r in _rows(jobs.collect_rentals_per_parent(spark, path))}
    assert got == {k: sorted(v, key=lambda x: x["id"]) for k, v in kids.items()}

    hist = {r["id"]: (r["customer_id"], (cm.get(r["movie_id"]) or {}).get("title")) for r in rentals.values()
            if r["customer_id"] in cc}
    got = {r["rental_id"]: (r["customer_id"], (r["movie"] or {}).get("title"))
           for r in _rows(jobs.customer_rental_history(spark, path))}
    assert got == hist

    def label(r):
        if r["start_date"] is None or r["rental_duration"] is None:
            return None
        day = datetime.fromtimestamp(r["start_date"] // 1000, tz=timezone.utc).strftime("%d-%b-%Y")
        return f"Rented on {day} for {r['rental_duration']}days"

    def name(c):
        if c is None or c["first_name"] is None or c["last_name"] is None:
            return None
        return f"{c['first_name']} {c['last_name']}"

    def poster(m):
        return None if m is None or m["title"] is None else f"/{m['title']}.jpg"

    labels = {r["id"]: (label(r), poster(cm.get(r["movie_id"])), name(cc.get(r["customer_id"])))
              for r in rentals.values()}
    got = {r["rental_id"]: (r["label"], r["poster"], r["full_name"]) for r in _rows(jobs.derive_display_labels(spark, path))}
    assert got == labels

    def sort_key(m):
        t = m["title"]
        return (t is not None, (t or "").rstrip(" ").lower(), m["id"])

    ordered = sorted(cm.values(), key=sort_key)
    got = _rows(jobs.page_sorted_rows(spark, path, number=1, size=7))
    assert [r["id"] for r in sorted(got, key=lambda r: r["rank"])] == [m["id"] for m in ordered[7:14]]
    assert {r["rank"] for r in got} == set(range(8, 15))
    assert all(r["total_rows"] == len(cm) and r["total_pages"] == math.ceil(len(cm) / 7) for r in got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_dimension_joins(spark, data_dir, folder):
    path = _path(data_dir, folder)
    rentals = load(path, "rental")
    movies = load(path, "movie")
    cm, vm = current(movies), versions(movies)
    tomb = {}
    for r in rentals:
        k = (r["partition"], r["offset"])
        if event_type(r) == "DELETE":
            tomb[k] = (r["entity"], None)
        else:
            m = cm.get(r["row"]["movie_id"])
            tomb[k] = (r["entity"], (m or {}).get("title"))
    got = {(r["partition"], r["offset"]): (r["key"], None if r["value"] is None else (r["value"]["movie"] or {}).get("title"))
           for r in _rows(jobs.join_keep_tombstones(spark, path))}
    assert got == tomb
    latest = {(r["partition"], r["offset"]): cm[r["row"]["movie_id"]]["title"] for r in rentals
              if r["row"] is not None and r["row"]["movie_id"] in cm}
    got = {(r["partition"], r["offset"]): r["movie"]["title"] for r in _rows(jobs.join_latest_dimension(spark, path))}
    assert got == latest
    for how in ("inner", "left"):
        expected = {}
        for r in rentals:
            if r["row"] is None or not has_pos(r):
                continue
            pos = (r["file"], r["pos"], r["row_no"])
            chosen = [(vp, row) for vp, row in vm.get(r["row"]["movie_id"], []) if vp <= pos]
            m = chosen[-1][1] if chosen else None
            vpos = chosen[-1][0] if chosen and m is not None else (None, None, None)
            if m is None and how == "inner":
                continue
            expected[(r["partition"], r["offset"])] = ((m or {}).get("title"), vpos)
        got = {(r["partition"], r["offset"]): ((r["movie"] or {}).get("title"),
                                               (r["movie_file"], r["movie_pos"], r["movie_row_no"]))
               for r in _rows(jobs.join_dimension_as_of(spark, path, how))}
        assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_requests(spark, data_dir, folder):
    path = _path(data_dir, folder)
    requests = table_rows(path, "rental_requests")
    cm, cc = current(load(path, "movie")), current(load(path, "customer"))

    def norm(s):
        return None if s is None else s.rstrip(" ").lower()

    by_name = {}
    for c in cc.values():
        if c["first_name"] is not None:
            by_name.setdefault(norm(c["first_name"]), []).append(c["id"])
    resolved = {}
    for q in requests:
        if q["channel"] != "web":
            continue
        ids = by_name.get(norm(q["login"]), []) if q["login"] is not None else []
        resolved[q["request_id"]] = (len(ids), ids[0] if len(ids) == 1 else None, len(ids) > 1)
    got = {r["request_id"]: (r["matches"], r["customer_id"], r["error"])
           for r in _rows(jobs.resolve_customer_by_login(spark, path))}
    assert got == resolved
    checks = {q["request_id"]: (q["movie_id"] in cm, q["customer_id"] in cc) for q in requests if q["channel"] == "rest"}
    got = {r["request_id"]: (r["movie_ok"], r["customer_ok"]) for r in _rows(jobs.check_rental_references(spark, path))}
    assert got == checks
    wanted = {q["movie_id"] for q in requests}
    got = {r["id"] for r in _rows(jobs.lookup_by_ids(spark, path))}
    assert got == {i for i in cm if i in wanted}

    decisions = {r["request_id"]: r for r in _rows(jobs.accept_rental_requests(spark, path))}
    assert set(decisions) == {q["request_id"] for q in requests}
    top = max(max(x for x in (c["entity"], (c["row"] or {}).get("id"), (c["before"] or {}).get("id")) if x is not None)
              for c in load(path, "rental", topic=None) if c["entity"] is not None)
    ids = []
    for q in requests:
        d = decisions[q["request_id"]]
        if q["channel"] == "web":
            n, cid, _ = resolved[q["request_id"]]
            reason = "unknown_customer" if n == 0 else ("ambiguous_customer" if n > 1 else None)
        else:
            cid = q["customer_id"] if q["customer_id"] in cc else None
            reason = "unknown_customer" if cid is None else None
        if reason is None and q["movie_id"] not in cm:
            reason = "unknown_movie"
        assert d["reason"] == reason, q
        assert d["status"] == ("accepted" if reason is None else "rejected")
        assert d["customer_id"] == (cid if cid is not None else q["customer_id"])
        if reason is None:
            ids.append(d["rental_id"])
            if q["channel"] == "web":
                assert d["rental_duration"] == 7 and d["start_date"] == q["received_at"].replace(tzinfo=None)
            else:
                assert d["rental_duration"] == q["rental_duration"]
        else:
            assert d["rental_id"] is None
    assert len(set(ids)) == len(ids) and all(i > top for i in ids)


@pytest.mark.parametrize("folder", FOLDERS)
def test_catalog_and_facts(spark, data_dir, folder):
    import hashlib

    path = _path(data_dir, folder)
    files = table_rows(path, "fact_files")
    expected = {}
    for f in files:
        try:
            items = json.loads(f["body"])
        except ValueError:
            continue
        if not isinstance(items, list):
            continue
        for n, e in enumerate(items):
            expected[(f["file_name"], n)] = tuple(None if e.get(k) is None else str(e.get(k))
                                                  for k in ("id", "fact", "date", "vote", "points"))
    got = {(r["file_name"], r["position"]): (r["id"], r["fact"], r["date"], r["vote"], r["points"])
           for r in _rows(jobs.load_fact_catalog(spark, path))}
    assert got == expected
    catalog = {n: v for (name, n), v in expected.items() if name == "facts-fr.json"}
    for bound in (None, 23):
        picks = _rows(jobs.attach_random_fact(spark, path, seed=7, bound=bound))
        size = bound or len(catalog)
        assert picks
        for p in picks:
            index = int(hashlib.md5(f"7:{p['identity']}".encode()).hexdigest()[:8], 16) % size
            assert p["index"] == index and p["fact_id"] == catalog[index][0]


def test_deep_pages_hold_the_same_rows(spark, data_dir):
    feeds = jobs._feeds(spark, f"{data_dir}/sf0.001")
    total = feeds.current("movie").count()
    for sort, size, number in (([("title", True)], 7, 3), ([("year", False), ("main_actor", True)], total // 2 + 1, 1), (None, 10, total)):
        near, far = (shop.page(feeds, sort, number, size, deep=deep).collect() for deep in (10 * total * size, 0))
        assert sorted(near, key=lambda r: r.rank) == sorted(far, key=lambda r: r.rank)
        assert len(near) == max(0, min(size, total - number * size))


def test_page_descending_puts_nulls_last(spark, data_dir):
    path = _path(data_dir, "odd")
    cm = current(load(path, "movie"))
    ordered = sorted(cm.values(), key=lambda m: (m["year"] is None, -(m["year"] or 0), m["id"]))
    size = 9
    for number in (0, 2):
        got = _rows(jobs.page_sorted_rows(spark, path, sort=[("year", False)], number=number, size=size))
        got_ids = [r["id"] for r in sorted(got, key=lambda r: r["rank"])]
        assert got_ids == [m["id"] for m in ordered[number * size:(number + 1) * size]]
