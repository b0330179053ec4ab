import json

from pyspark.sql import functions as F

from changeflow.functions.json import key_id
from changeflow.operators import decode
from changeflow.sources.records import read_catalog
from records import envelope, key, records

MOVIE = {"id": 1, "main_actor": "A", "title": "T", "year": 2000}


def _decoded(spark, rows):
    df = decode.decode_changes(records(spark, rows), "movie")
    return {r["offset"]: r for r in df.collect()}


def test_value_forms(spark):
    rows = [
        (key(1, "schema"), envelope(MOVIE, schema=True), 0, 0),
        (key(1), envelope(MOVIE), 0, 1),
        (key(1, "plain"), envelope(MOVIE, wrapper=None), 0, 2),
        (key(1, "bare"), json.dumps(MOVIE), 0, 3),
        (key(1), json.dumps({**MOVIE, "_eventType": "DELETE"}), 0, 4),
        (key(1), None, 0, 5),
        (key(1), "null", 0, 6),
        (key(1), '{"payload":null}', 0, 7),
        (key(1), envelope(None, before=MOVIE, op="d"), 0, 8),
        (key(1), '{"payload":{"before":null,"after":{"id":1,', 0, 9),
        # made-up row with quoted numbers and an unknown column
        (key(1), json.dumps({"payload": {"after": {"id": "1", "year": "1999", "extra": 5}, "op": "u",
                                         "source": {"file": "f", "pos": "7", "row": 0}}}), 0, 10),
    ]
    d = _decoded(spark, rows)
    assert d[0]["form"] == "schema_envelope" and d[0]["row"]["title"] == "T" and d[0]["event_type"] == "UPSERT"
    assert d[1]["form"] == "envelope" and d[1]["pos"] == 100 and d[1]["snapshot"] is False
    assert d[2]["form"] == "bare_envelope" and d[2]["row"]["year"] == 2000
    assert d[3]["form"] == "flat" and d[3]["file"] is None and d[3]["snapshot"] is None
    assert d[4]["form"] == "flat" and d[4]["event_type"] == "DELETE" and d[4]["row"]["id"] == 1
    for off in (5, 6):
        assert d[off]["form"] == "tombstone" and d[off]["row"] is None and d[off]["event_type"] == "DELETE"
    assert d[7]["form"] == "payload_null" and d[7]["row"] is None and d[7]["event_type"] == "DELETE"
    assert d[8]["row"] is None and d[8]["before"]["title"] == "T" and d[8]["op"] == "d"
    assert d[9]["form"] == "malformed" and d[9]["row"] is None
    assert d[10]["row"]["id"] == 1 and d[10]["row"]["year"] == 1999 and d[10]["pos"] == 7
    good = decode.decode_values(records(spark, rows), "movie")
    assert 9 not in {r["offset"] for r in good.collect()}


def test_snapshot_flag_forms(spark):
    rows = [
        (key(1), envelope(MOVIE, snapshot=True), 0, 0),
        (key(1), envelope(MOVIE, snapshot="last"), 0, 1),
        (key(1), envelope(MOVIE, snapshot="false"), 0, 2),
    ]
    d = _decoded(spark, rows)
    assert [d[i]["snapshot"] for i in range(3)] == [True, True, False]


def test_key_forms(spark):
    df = spark.createDataFrame(
        [(' 12 ',), ('"13"',), ('{"payload":{"id":14}}',), ('{"schema":{"a":1},"payload":{"id":"15"}}',),
         ('{"id":16}',), ('{"x":1}',), ('{"payload":{"id":',), (None,), ('12.5',)], "key string")
    got = [r[0] for r in df.select(key_id(F.col("key"))).collect()]
    assert got == [12, 13, 14, 15, 16, None, None, None, None]


def test_rejects_and_strict(spark):
    rows = [
        (key(1), envelope(MOVIE), 0, 0),
        (key(2), '{"payload":{"after":', 0, 1),
        (key(3), envelope({**MOVIE, "id": 3, "rating": 5}), 0, 2),
        (key(4), json.dumps({**MOVIE, "id": 4, "_eventType": "UPSERT"}), 0, 3),
        (key(5), json.dumps({**MOVIE, "id": 5, "colour": "red"}), 0, 4),
    ]
    recs = records(spark, rows)
    good, bad = decode.split_rejects(recs, "movie")
    assert {(r["offset"], r["reason"]) for r in bad.collect()} == {(1, "malformed")}
    assert {r["offset"] for r in good.collect()} == {0, 2, 3, 4}
    good, bad = decode.split_rejects(recs, "movie", strict=True)
    assert {(r["offset"], r["reason"]) for r in bad.collect()} == {(1, "malformed"), (2, "unknown_field"),
                                                                   (4, "unknown_field")}
    assert {r["offset"] for r in good.collect()} == {0, 3}


def test_rejects_can_fail_the_job(spark):
    import pytest

    # made-up truncated value, as a producer cut off mid-write would leave it
    rows = [(key(1), envelope(MOVIE), 0, 0), (key(2), '{"payload":{"after":', 0, 1)]
    good, _ = decode.split_rejects(records(spark, rows), "movie", on_error="fail")
    with pytest.raises(Exception, match="rejected change record"):
        good.collect()


def test_text_that_is_almost_json_is_malformed(spark):
    # made-up values: single quotes, text after the closing brace, and a source block without a snapshot flag
    rows = [
        (key(1), "{'id': 1, 'title': 'T'}", 0, 0),
        (key(1), json.dumps(MOVIE) + " trailing", 0, 1),
        (key(1), json.dumps(MOVIE) + " \n", 0, 2),
        (key(1), json.dumps({"payload": {"after": MOVIE, "op": "u", "source": {"file": "f"}}}), 0, 3),
    ]
    d = _decoded(spark, rows)
    assert [d[i]["form"] for i in range(4)] == ["malformed", "malformed", "flat", "envelope"]
    assert d[3]["snapshot"] is False


def test_text_fields_named_like_envelope_blocks_are_ignored(spark):
    # made-up flat rows with unknown text fields called `source`, `schema` and `payload`
    rows = [
        (key(1), json.dumps({"source": "web", **MOVIE}), 0, 0),
        (key(1), json.dumps({**MOVIE, "schema": "v2"}), 0, 1),
        (key(1), json.dumps({"payload": "none", **MOVIE}), 0, 2),
    ]
    d = _decoded(spark, rows)
    assert [(d[i]["form"], d[i]["row"].asDict()) for i in range(3)] == [("flat", MOVIE)] * 3


def test_text_after_the_first_json_value_is_malformed(spark):
    good, tails = json.dumps(MOVIE), ["}", " " + json.dumps(MOVIE), " x}", "," + json.dumps(MOVIE), "]", "] }"]
    d = _decoded(spark, [(key(1), good + tail, 0, i) for i, tail in enumerate([*tails, " \n"])])
    assert {i: r["form"] for i, r in d.items()} == {**dict.fromkeys(range(len(tails)), "malformed"), len(tails): "flat"}


def test_catalogues_are_one_whole_array(spark):
    bodies = ['[{"id": "1"}]', '[{"id": "1"}] junk]', '[{"id": "1"}]]', '[{"id": "1"}],[]', '{"id": "1"}', " [ ] ", "[1]", '[{"id": "1"}']
    rows, failed = read_catalog(spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)], "file_name string, body string"))
    assert sorted((r.file_name, r.id) for r in rows.collect()) == [("0", "1"), ("6", None)]
    assert {r.file_name for r in failed.collect()} == {"1", "2", "3", "4", "7"}
