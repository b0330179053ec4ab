"""Builders of made-up topic records for tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from changeflow import schemas

BASE = datetime(2026, 2, 2, tzinfo=timezone.utc)
SCHEMA_BLOCK = {"type": "struct", "fields": [{"type": "int64", "field": "id"}], "optional": False}


def envelope(after, before=None, op="c", file="mysql-bin.000001", pos=100, row=0, snapshot=False,
             version="1.6.2.Final", db="inventory", table="movie", wrapper="payload", schema=False, ts_ms=1000):
    source = {"version": version, "name": "shopdb", "file": file, "pos": pos, "row": row,
              "snapshot": snapshot, "db": db, "table": table, "ts_ms": ts_ms}
    body = {"before": before, "after": after, "source": source, "op": op, "ts_ms": ts_ms + 5}
    if wrapper is None:
        return json.dumps(body)
    value = {"payload": body}
    if schema:
        value = {"schema": SCHEMA_BLOCK, "payload": body}
    return json.dumps(value)


def key(row_id, form="payload"):
    if form == "payload":
        return json.dumps({"payload": {"id": row_id}})
    if form == "schema":
        return json.dumps({"schema": SCHEMA_BLOCK, "payload": {"id": row_id}})
    if form == "plain":
        return json.dumps({"id": row_id})
    return str(row_id)


def records(spark, rows, topic="shopdb.inventory.movie"):
    """rows: (key, value, partition, offset) or (key, value, partition, offset, topic)."""
    out = []
    for r in rows:
        k, v, p, o = r[:4]
        t = r[4] if len(r) > 4 else topic
        out.append((k, v, t, p, o, BASE + timedelta(seconds=o)))
    return spark.createDataFrame(out, schemas.RECORD_SCHEMA)
