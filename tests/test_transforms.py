from pyspark.sql import functions as F

from changeflow.functions.time import convert_times
from changeflow.operators.transforms import auto_reply, drop_deletes, rewrite_headers, route


def test_rewrite_headers(spark):
    df = spark.createDataFrame([({"CamelHttpUri": "x", "kafka.KEY": "1", "keep": "y"},)], "headers map<string,string>")
    out = rewrite_headers(df, r"^(Camel|kafka[.]).*", {"CamelHttpMethod": "GET", "keep": "z"}).first()["headers"]
    assert out == {"keep": "z", "CamelHttpMethod": "GET"}


def test_route_and_drop_deletes(spark):
    df = spark.createDataFrame([(1, "A"), (2, None), (3, "B")], "id int, actor string")
    routed = route(df, [("match", F.col("actor") == "A")], "other")
    assert {r["id"]: r["route"] for r in routed.collect()} == {1: "match", 2: "other", 3: "other"}
    rows = spark.createDataFrame([(1, (1,)), (2, None)], "id int, row struct<x:int>")
    assert [r["id"] for r in drop_deletes(rows).collect()] == [1]
    assert auto_reply(df, "id", "hi").count() == 3


def test_convert_times(spark):
    # made-up start dates in the forms a producer may send
    df = spark.createDataFrame([("1558108932000",), ("2019-05-17",), ("2019-05-17T15:22:12Z",), ("soon",)], "s string")
    got = [r["s_ms"] for r in convert_times(df, ["s"]).collect()]
    assert got == [1558108932000, 1558051200000, 1558106532000, None]
