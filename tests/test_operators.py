import random

from changeflow.operators import tables
from changeflow.sources.records import number_lines


def test_number_rows_is_consecutive_in_order(spark):
    rng = random.Random(3)
    values = rng.sample(range(100_000), 5_000)
    df = spark.createDataFrame([(v, f"x{v}") for v in values], "k long, s string").repartition(7)
    got = tables.number_rows(df, ["k"]).select("k", "_row_number").collect()
    by_k = {r["k"]: r["_row_number"] for r in got}
    assert [by_k[k] for k in sorted(values)] == list(range(1, len(values) + 1))


def test_number_lines_follows_file_order(spark, work_dir):
    path = f"{work_dir}/lines.txt"
    with open(path, "w") as f:
        f.write("\n".join(f"line {i}" for i in range(2_000)) + "\n")
    lines = spark.read.option("maxPartitionBytes", "4096").text(path)
    got = number_lines(lines).collect()
    assert sorted((r["line_no"], r["value"]) for r in got) == [(i + 1, f"line {i}") for i in range(2_000)]


def test_compact_keeps_last_record_per_key(spark):
    rows = [("t", 0, "a", "1", 0), ("t", 0, "b", "1", 1), ("t", 0, "a", "2", 2), ("t", 0, "b", None, 3),
            ("t", 1, "a", "9", 0)]
    df = spark.createDataFrame(rows, "topic string, partition int, key string, value string, offset long")
    kept = {(r["partition"], r["key"]): r["value"]
            for r in tables.compact(df, ["topic", "partition", "key"], ["offset"]).collect()}
    assert kept == {(0, "a"): "2", (0, "b"): None, (1, "a"): "9"}
    live = tables.compact(df, ["topic", "partition", "key"], ["offset"], keep_tombstones=False, value="value")
    assert {(r["partition"], r["key"]) for r in live.collect()} == {(0, "a"), (1, "a")}


def test_collect_children_gives_empty_lists(spark):
    parents = spark.createDataFrame([(1,), (2,)], "id long")
    children = spark.createDataFrame([(10, 1, "x"), (5, 1, "y"), (7, None, "z")], "id long, parent long, v string")
    got = {r["id"]: [c["id"] for c in r["children"]]
           for r in tables.collect_children(parents, children, "parent", ["id", "v"]).collect()}
    assert got == {1: [5, 10], 2: []}
