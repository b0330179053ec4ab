"""Time conversions between epoch numbers, ISO text and timestamps.

Whole numbers, quoted or not, are epoch values in the given unit; other text is
read as ISO-8601 (a date, or a date and time; the session time zone applies
when no offset is given). A time without a date, other text and numbers beyond the
range of a timestamp give null. All are built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EPOCH = {
    "seconds": F.timestamp_seconds,
    "millis": F.timestamp_millis,
    "micros": F.timestamp_micros,
}

#: Largest epoch numbers that a timestamp can hold, in whole years before its limit.
_LARGEST = {"seconds": 9_000_000_000_000, "millis": 9_000_000_000_000_000, "micros": 9_000_000_000_000_000_000}


def to_timestamp(value: Column, unit: str = "millis") -> Column:
    """A timestamp from an epoch number (as number or text) or ISO-8601 text."""
    text = F.trim(value.cast("string"))
    whole = text.rlike(r"^-?[0-9]+$")
    number = text.try_cast("bigint")
    fits = F.when(number.between(-_LARGEST[unit], _LARGEST[unit]), number)
    return F.when(whole, _EPOCH[unit](fits)).when(text.rlike(r"^[0-9]{4}-"), F.try_to_timestamp(text))


def to_epoch(ts: Column, unit: str = "millis") -> Column:
    """Epoch number of a timestamp in the given unit."""
    return {"seconds": F.unix_seconds, "millis": F.unix_millis, "micros": F.unix_micros}[unit](ts)


def utc_day(epoch_ms: Column) -> Column:
    """UTC calendar day of epoch milliseconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_ms / F.lit(86_400_000)).cast("int"))


def convert_times(df: DataFrame, fields: list[str], unit: str = "millis") -> DataFrame:
    """Replace each field by its timestamp, adding `<field>_ms` with epoch milliseconds."""
    out = df
    for f in fields:
        out = out.withColumn(f, to_timestamp(F.col(f), unit)).withColumn(f"{f}_ms", F.unix_millis(F.col(f)))
    return out
