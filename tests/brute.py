"""A plain-Python reading of the change records, used to check the Spark jobs row for row.

It decodes every record with the `json` module, one at a time, and applies the
same rules as the jobs: only practical for the small test folders.
"""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq

COLUMNS = {
    "rental": {"id": int, "rental_duration": int, "start_date": int, "customer_id": int, "movie_id": int},
    "movie": {"id": int, "main_actor": str, "title": str, "year": int},
    "customer": {"id": int, "first_name": str, "last_name": str, "twitter_handle": str},
}


def _int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and re.fullmatch(r"\s*-?[0-9]+\s*", v):
        return int(v)
    return None


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def typed(row, table):
    if row is None:
        return None
    return {c: (_int(row.get(c)) if t is int else _text(row.get(c))) for c, t in COLUMNS[table].items()}


def key_id(k):
    if k is None:
        return None
    t = k.strip()
    if re.fullmatch(r'"?-?[0-9]+"?', t):
        return int(t.strip('"'))
    try:
        obj = json.loads(t)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    p = obj.get("payload")
    if isinstance(p, dict) and _int(p.get("id")) is not None:
        return _int(p.get("id"))
    return _int(obj.get("id"))


def decode(rec, table):
    """None for malformed records; else a dict with row, position and ids."""
    v = rec["value"]
    out = {"partition": rec["partition"], "offset": rec["offset"], "topic": rec["topic"], "id": key_id(rec["key"]),
           "timestamp": rec["timestamp"], "row": None, "before": None, "file": None, "pos": None, "row_no": None,
           "envelope": False, "op": None, "ts_ms": None, "snapshot": None, "flat_delete": False, "form": "tombstone",
           "version": None, "db": None, "table": None, "source_ms": None, "raw": None}
    if v is None or v.strip() == "null":
        pass
    else:
        try:
            obj = json.loads(v)
        except ValueError:
            return None
        if not isinstance(obj, dict):
            return None
        env = None
        if "payload" in obj:
            env = obj["payload"]
            if env is None:
                env = {}
                out["form"] = "payload_null"
            else:
                out["form"] = "schema_envelope" if "schema" in obj else "envelope"
        elif any(k in obj for k in ("op", "source", "after", "before")):
            env = obj
            out["form"] = "bare_envelope"
        if env is not None:
            out["envelope"] = bool(env)
            out["raw"] = env
            out["row"] = typed(env.get("after"), table)
            out["before"] = typed(env.get("before"), table)
            src = env.get("source") or {}
            if env:
                out["file"], out["pos"], out["row_no"] = src.get("file"), _int(src.get("pos")), _int(src.get("row"))
                out["op"], out["ts_ms"] = env.get("op"), _int(env.get("ts_ms"))
                snap = src.get("snapshot")
                out["snapshot"] = snap is True or snap in ("true", "last")
                out["version"], out["db"], out["table"] = src.get("version"), src.get("db"), src.get("table")
                ms = _int(src.get("ts_ms"))
                sec = _int(src.get("ts_sec"))
                out["source_ms"] = ms if ms is not None else (sec * 1000 if sec is not None else None)
        else:
            out["form"] = "flat"
            out["raw"] = obj
            out["row"] = typed(obj, table)
            out["flat_delete"] = obj.get("_eventType") == "DELETE"
    ids = [out["id"], (out["row"] or {}).get("id"), (out["before"] or {}).get("id")]
    out["entity"] = next((i for i in ids if i is not None), None)
    return out


def raw(folder, table):
    return pq.read_table(f"{folder}/{table}_records.parquet").to_pylist()


def load(folder, table, topic="shopdb.inventory.{}"):
    recs = raw(folder, table)
    seen = {}
    for r in recs:
        if topic is not None and r["topic"] != topic.format(table):
            continue
        d = decode(r, table)
        if d is not None:
            seen[(d["partition"], d["offset"])] = d
    return list(seen.values())


def current(changes):
    last = {}
    for c in changes:
        if c["entity"] is None:
            continue
        k = (c["partition"], c["offset"])
        if c["entity"] not in last or k > last[c["entity"]][0]:
            last[c["entity"]] = (k, c["row"])
    return {i: row for i, (_, row) in last.items() if row is not None}


def has_pos(c):
    return c["file"] is not None and c["pos"] is not None and c["row_no"] is not None


def versions(changes):
    per = {}
    for c in changes:
        if c["entity"] is None or not has_pos(c):
            continue
        k = (c["entity"], c["file"], c["pos"], c["row_no"])
        o = (c["partition"], c["offset"])
        if k not in per or o > per[k][0]:
            per[k] = (o, c["row"])
    by_id = {}
    for (i, f, p, r), (_, row) in per.items():
        by_id.setdefault(i, []).append(((f, p, r), row))
    for v in by_id.values():
        v.sort(key=lambda x: x[0])
    return by_id


def in_force(by_id, i, pos):
    found = None
    for vpos, row in by_id.get(i, []):
        if vpos <= pos:
            found = row
        else:
            break
    return found


def enrich(folder, actor, mode):
    rentals = load(folder, "rental")
    movies = load(folder, "movie")
    customers = load(folder, "customer")
    out = {}
    if mode == "latest":
        cm, cc = current(movies), current(customers)
        for r in rentals:
            row = r["row"]
            if row is None:
                continue
            m, c = cm.get(row["movie_id"]), cc.get(row["customer_id"])
            if m and c and m["main_actor"] == actor:
                out[(r["partition"], r["offset"])] = (row["customer_id"], row["id"], m["id"], m["title"], c["id"])
    else:
        vm, vc = versions(movies), versions(customers)
        for r in rentals:
            row = r["row"]
            if row is None or not has_pos(r):
                continue
            pos = (r["file"], r["pos"], r["row_no"])
            m, c = in_force(vm, row["movie_id"], pos), in_force(vc, row["customer_id"], pos)
            if m and c and m["main_actor"] == actor:
                out[(r["partition"], r["offset"])] = (row["customer_id"], row["id"], m["id"], m["title"], c["id"])
    return out


def event_type(c):
    return "DELETE" if c["row"] is None or c["flat_delete"] else "UPSERT"


def table_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()
