"""An archive of enriched rentals from which a customer's personal data can be taken out again.

Rows lie in folders by a hash of the customer id, so the folders that can hold a customer are
known without a search. A redaction rewrites only those folders and leaves all other files as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.sinks import stored

PERSONAL = ("first_name", "last_name", "twitter_handle")


def _folder(customer_id: Column, folders: int) -> Column:
    return F.pmod(F.xxhash64(customer_id), F.lit(folders)).cast("int").alias("folder")


def archive_by_customer(enriched: DataFrame, path: str, folders: int = 64) -> None:
    """Add enriched rentals to the archive at `path`; keep `folders` the same for all of its rows."""
    rows = enriched.select("*", F.lit(False).alias("redacted"), _folder(F.col("customer_id"), folders))
    rows.write.mode("append").partitionBy("folder").parquet(f"{path}/rows")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All archived rows, with `redacted` for those without personal data."""
    return spark.read.parquet(f"{path}/rows").drop("folder")


def redact_customers(spark: SparkSession, path: str, customers: DataFrame, folders: int = 64) -> None:
    """Take the names and handles of `customers` (`customer_id`) out of the archive; the same customers again change nothing.

    The rewritten folders are first stored beside the archive, without the removed values, and then
    replace the old ones. If a run is stopped meanwhile, the next one replaces them again, so no
    row is lost.
    """
    for part in stored.part_names(spark, f"{path}/redactions"):
        _replace(spark, path, part)
    rows = spark.read.parquet(f"{path}/rows")
    gone = customers.select("customer_id", _folder(F.col("customer_id"), folders)).distinct()
    open_rows = rows.where(~F.col("redacted")).join(gone, ["folder", "customer_id"], "left_semi")
    touched = [r.folder for r in open_rows.select("folder").distinct().collect()]
    if not touched:
        return
    marked = rows.where(F.col("folder").isin(touched)).join(gone.withColumn("_gone", F.lit(True)), ["folder", "customer_id"], "left")
    redacted = F.col("redacted") | F.coalesce("_gone", F.lit(False))
    customer = F.col("customer")
    for name in PERSONAL:
        customer = customer.withField(name, F.when(~redacted, F.col("customer")[name]))
    stored.add_part(marked.withColumns({"customer": customer, "redacted": redacted}).select(rows.columns), f"{path}/redactions")
    _replace(spark, path, stored.part_names(spark, f"{path}/redactions")[-1])


def _replace(spark: SparkSession, path: str, part: str) -> None:
    """Replace the folders that a stored redaction holds, unless that was done."""
    if stored.is_complete(spark, f"{path}/redactions-done/{part}"):
        return
    rows = spark.read.parquet(f"{path}/redactions/{part}")
    (rows.repartition("folder").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("folder").parquet(f"{path}/rows"))
    stored.write_once(rows.limit(0), f"{path}/redactions-done/{part}")
