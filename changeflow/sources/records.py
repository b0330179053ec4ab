"""Sources of topic records, dumps, catalogues, database tables and messages.

Records follow the column layout of Spark's Kafka source:
`key, value, topic, partition, offset, timestamp`, with key and value as text.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow import schemas


#: What Kafka's start offsets call the earliest record of a partition.
EARLIEST_OFFSET = -2


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table_files(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table `name` stored in `folder`."""
    return spark.read.parquet(table_path(folder, name))


def read_records(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Captured topic records of one table, stored as `<table>_records` in `folder`."""
    return read_table_files(spark, folder, f"{table}_records").select(*schemas.RECORD_COLUMNS)


def select_from(records: DataFrame, topics: list[str], start: str | dict[tuple[str, int], int] = "earliest") -> DataFrame:
    """Records of the listed topics from a start position.

    `start` is 'earliest', 'latest' (nothing already stored) or start offsets per
    (topic, partition); a partition not named starts at its earliest record.
    The start offsets become one filter that Parquet can use for row-group skipping.
    """
    picked = records.where(F.col("topic").isin(topics))
    if start == "latest":
        return picked.where(F.lit(False))
    if isinstance(start, dict) and start:
        cond = None
        named = None
        for (topic, partition), offset in start.items():
            here = (F.col("topic") == topic) & (F.col("partition") == partition)
            term = here & (F.col("offset") >= offset)
            cond = term if cond is None else cond | term
            named = here if named is None else named | here
        picked = picked.where(cond | ~named)
    return picked


def kafka_options(bootstrap: str, topics: list[str], start: str | dict[tuple[str, int], int] = "earliest",
                  security: dict[str, str] | None = None, partition_counts: dict[str, int] | None = None) -> dict[str, str]:
    """Options of Spark's Kafka source for the same start rules, with security settings passed through.

    Kafka wants a start offset for every partition. With offsets as `start`, give each topic's
    number of partitions in `partition_counts`; those without an offset start at their earliest record.
    Security settings (TLS or SCRAM) are given without the `kafka.` prefix, such as
    `security.protocol` or `sasl.jaas.config`, and are prefixed here.
    """
    import json

    opts = {"kafka.bootstrap.servers": bootstrap, "subscribe": ",".join(topics)}
    if isinstance(start, dict):
        per_topic: dict[str, dict[str, int]] = {}
        for (topic, partition), offset in start.items():
            per_topic.setdefault(topic, {})[str(partition)] = offset
        for topic in topics:
            named = per_topic.setdefault(topic, {})
            for partition in range((partition_counts or {}).get(topic, 0)):
                named.setdefault(str(partition), EARLIEST_OFFSET)
            if not named:
                raise ValueError(f"partition_counts must give the number of partitions of topic {topic}")
        opts["startingOffsets"] = json.dumps(per_topic)
    else:
        opts["startingOffsets"] = start
    for k, v in (security or {}).items():
        opts[k if k.startswith("kafka.") else f"kafka.{k}"] = v
    return opts


def read_topics(spark: SparkSession, topics: list[str], source: str, start="earliest",
                options: dict[str, str] | None = None, stream: bool = False,
                partition_counts: dict[str, int] | None = None) -> DataFrame:
    """Subscribe to keyed topics.

    `source` is a broker address (read with Spark's Kafka source) or a folder of
    record files with the same columns (a replay copy). Key and value are cast to
    text as the decoders expect. A stream from 'latest' over a folder takes the files
    written after this call. When such a stream is started again on its checkpoint, give
    the time of its first start as `start`, so that files written in between count.
    `partition_counts` is explained at `kafka_options`.
    """
    if source.startswith("kafka://"):
        opts = kafka_options(source[len("kafka://"):], topics, start, options, partition_counts)
        reader = spark.readStream if stream else spark.read
        raw = reader.format("kafka").options(**opts).load()
        return raw.select(
            F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
            "topic", "partition", "offset", "timestamp",
        )
    if stream:
        raw = spark.readStream.schema(schemas.RECORD_SCHEMA).options(**(options or {})).parquet(source)
        if start == "latest":
            start = datetime.now(timezone.utc)
        if isinstance(start, datetime):
            raw, start = raw.where(F.col("_metadata.file_modification_time") > F.lit(start)), "earliest"
    else:
        raw = spark.read.parquet(source)
    return select_from(raw.select(*schemas.RECORD_COLUMNS), topics, start)


def read_log_dump(spark: SparkSession, path: str, topic: str, table: str) -> DataFrame:
    """Load `key<TAB>value` topic dumps as records with the source position of each value.

    Lines are numbered from 1 in file order (see `number_lines`). The key is the
    text before the first TAB and the value the rest, null when empty; a line
    without TAB has a null key and the whole line as value. The envelope's source
    position (file, pos, row) orders rows across dumps; other values have none.
    """
    from changeflow.operators.decode import decode_changes

    numbered = number_lines(spark.read.text(path).select(F.col("value").alias("line")))
    has_tab = F.instr(F.col("line"), "\t") > 0
    parts = F.split(F.col("line"), "\t", 2)
    recs = numbered.select(
        F.when(has_tab, parts[0]).alias("key"),
        F.when(has_tab, F.when(parts[1] != "", parts[1])).otherwise(F.col("line")).alias("value"),
        F.lit(topic).alias("topic"),
        F.lit(0).alias("partition"),
        F.col("line_no").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"),
    )
    decoded = decode_changes(recs, table, keep=["key", "value"])
    return decoded.select(
        F.col("offset").alias("line_no"), "key", "value", "topic", "file", "pos", "row_no"
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Number rows from 1 in file order, as `line_no`, without one task seeing all lines.

    Each row is tagged with its file, the start of its input split and its place in
    the split; per-split counts are summed in (file, split start) order over the
    small table of splits, and each row adds its split's base to its own place.
    """
    from pyspark.sql import Window

    mono = F.monotonically_increasing_id()
    tagged = lines.select(
        "*",
        F.input_file_name().alias("_file"),
        F.input_file_block_start().alias("_block"),
        F.spark_partition_id().alias("_part"),
        mono.alias("_mono"),
    )
    splits = tagged.groupBy("_file", "_block", "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first")
    )
    order = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    bases = splits.select("_file", "_block", "_part", "_first",
                          F.coalesce(F.sum("_n").over(order), F.lit(0)).alias("_base"))
    return tagged.join(F.broadcast(bases), ["_file", "_block", "_part"]).select(
        "*", (F.col("_base") + F.col("_mono") - F.col("_first") + 1).alias("line_no")
    ).drop("_file", "_block", "_part", "_mono", "_first", "_base")


def read_catalog(bodies: DataFrame, name_col: str = "file_name", body_col: str = "body") -> tuple[DataFrame, DataFrame]:
    """Fact catalogue files to one row per array element, keeping its position.

    Returns (elements, failed files). A body that is not a valid JSON array gives no
    elements and is reported with the reason; an element that is not an object has
    null fields.
    """
    # In a list with a last element after it, text that follows the array is an error or one element more.
    parsed = bodies.select(
        F.col(name_col).alias("file_name"),
        F.from_json(F.concat(F.lit("["), F.col(body_col), F.lit(",null]")), "ARRAY<ARRAY<STRING>>",
                    {"allowSingleQuotes": "false"}).alias("_bodies"),
    ).withColumn("_items", F.when(F.size("_bodies") == 2, F.col("_bodies")[0]))
    ok = F.col("_items").isNotNull()
    elements = parsed.where(ok).select("file_name", F.posexplode("_items").alias("position", "_text"))
    elements = elements.withColumn("_e", F.from_json("_text", "MAP<STRING, STRING>"))
    date = F.col("_e")["date"]
    rows = elements.select(
        "file_name",
        F.col("position").cast("int").alias("position"),
        *[F.col("_e")[f].alias(f) for f in ("id", "fact", "date", "vote", "points")],
        F.when(F.trim(date).rlike(r"^-?[0-9]+$"), F.timestamp_seconds(F.trim(date).try_cast("bigint"))).alias("date_ts"),
    )
    failed = parsed.where(~ok).select("file_name", F.lit("not a JSON array").alias("reason"))
    return rows, failed


def read_table(spark: SparkSession, url: str, table: str, partition_by: str | None = None,
               num_partitions: int = 8, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a whole database table over JDBC, split across tasks by a numeric column.

    The bounds of the split column are read with one small aggregate query first,
    so each task reads one range with its own connection.
    """
    props = dict(properties or {})
    if partition_by is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({partition_by}) AS lo, MAX({partition_by}) AS hi FROM {table}) b", properties=props
    ).first()
    lo, hi = (bounds[0], bounds[1]) if bounds is not None else (None, None)
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_by, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=num_partitions, properties=props)


def read_messages(spark: SparkSession, source: str, fmt: str = "parquet", schema=None, stream: bool = True,
                  options: dict[str, str] | None = None) -> DataFrame:
    """Read landed text lines or chat messages, as a stream by default."""
    reader = spark.readStream if stream else spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.options(**(options or {})).format(fmt).load(source)
