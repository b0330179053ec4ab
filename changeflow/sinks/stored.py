"""Tables on shared storage: rows kept for several outputs, tables that grow part by part, and tables replaced version by version.

A new version is a complete folder written beside the old ones. It counts once its
write is committed, so readers never meet a half-written table and a failed run
leaves the last version in force. One writer at a time may add versions.
"""

from __future__ import annotations

import tempfile
import uuid

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.sinks.outputs import upsert_by_key


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    When it is not set, a session on one machine gets a temporary folder; on a cluster it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="changeflow-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir must name a folder shared by the driver and all executors")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _committed(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a pattern whose last write was committed, in order of their names."""
    markers = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = markers.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(markers)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to `path` was committed."""
    return bool(_committed(spark, path))


def keep(df: DataFrame, path: str, split_by: str | None = None) -> DataFrame:
    """Write rows to a new folder and return them read back.

    Outputs that follow start from the stored rows, so they agree and nothing is
    computed twice. `split_by` gives each value of that column its own subfolder;
    the column then comes last.
    """
    writer = df.write.partitionBy(split_by) if split_by else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def latest_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The last committed version of a table; None before the first."""
    versions = _committed(spark, f"{path}/v*")
    return spark.read.parquet(versions[-1]) if versions else None


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Make `df` the table's next version and return it read back."""
    versions = _committed(df.sparkSession, f"{path}/v*")
    number = int(versions[-1].rsplit("/v", 1)[1].split("-")[0]) + 1 if versions else 1
    return keep(df, f"{path}/v{number:09d}-{uuid.uuid4().hex[:12]}")


def upsert_version(updates: DataFrame, path: str, key: str) -> DataFrame:
    """Upsert stored `updates` into a table by key; the same updates again give the same table."""
    return write_version(upsert_by_key(latest_version(updates.sparkSession, path), updates, key), path)


def add_part(df: DataFrame, path: str) -> None:
    """Append rows to a table as one part, which counts from the moment its write is committed."""
    number = len(part_names(df.sparkSession, path)) + 1
    df.write.parquet(f"{path}/p{number:09d}-{uuid.uuid4().hex[:12]}")


def part_names(spark: SparkSession, path: str) -> list[str]:
    """Names of a table's committed parts, oldest first."""
    return [p.rsplit("/", 1)[1] for p in _committed(spark, f"{path}/p*")]


def read_parts(spark: SparkSession, path: str) -> DataFrame | None:
    """All committed parts of a table; None before the first."""
    names = part_names(spark, path)
    return spark.read.parquet(*[f"{path}/{n}" for n in names]) if names else None


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write rows to `path` unless an earlier run has done so, and return what it holds.

    What a run that was stopped has left there unfinished is replaced.
    """
    if not is_complete(df.sparkSession, path):
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def add_days(df: DataFrame, path: str, column: str, last: date) -> DataFrame:
    """Store the rows of all days up to `last` that a table does not have yet, and return the whole table.

    A run adds one part, named for its last day. The same run again adds nothing.
    """
    names = part_names(df.sparkSession, path)
    if not names or names[-1] < f"p{last}":
        fresh = df.where(F.col(column) > F.lit(names[-1][1:]).cast("date")) if names else df
        write_once(fresh.where(F.col(column) <= F.lit(last)), f"{path}/p{last}")
    return read_parts(df.sparkSession, path)


def announce(spark: SparkSession, folder: str, batch_id: int) -> None:
    """Tell the followers of `folder` that a batch is committed: one file with its number, made whole and only once."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    announced = hadoop.Path(f"{folder}/{batch_id:012d}")
    files = announced.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(announced):
        return
    # Names that start with an underscore are hidden from readers.
    draft = hadoop.Path(f"{folder}/_{batch_id}-{uuid.uuid4().hex[:12]}")
    out = files.create(draft)
    out.write(f"{batch_id}\n".encode())
    out.close()
    files.rename(draft, announced)
