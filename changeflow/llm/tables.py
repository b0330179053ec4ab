"""Helpers shared by the corpus operators: stored steps, word hashes, sorted groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.streaming.jobs import new_work_dir

REMEMBERED_WORDS = 500_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written once to a fresh folder under `spark.checkpoint.dir` and read back.

    Later steps then start from files that every executor can read, so a lost
    executor costs no more than its running tasks, and Spark plans joins from
    the real size. The files stay until the checkpoint folder is cleared.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@lru_cache(maxsize=1)
def kept_in_worker(make: Callable[..., Any], *args: str) -> Any:
    """`make(*args)`, kept by this Python worker from task to task until another thing is asked for.

    Workers outlive a job, so what each operator kept for itself would add up and take memory from the next ones.
    """
    return make(*args)


def unused_name(df: DataFrame, name: str) -> str:
    """`name`, lengthened until `df` has no such column, for a column that must not replace one of the caller's."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hash by word; forgets all when it holds `REMEMBERED_WORDS`."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "replace"))
        return value

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def window_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of `size` consecutive codes; none when there are fewer."""
    count = len(codes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + codes[k:k + count]
    return mix(total)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of a key-sorted stream cut only between groups, so that each holds whole groups."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        changed = np.zeros(batch.num_rows - 1, bool)
        for key in keys:
            column = batch.column(key)
            changed |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        starts = [0, *(np.flatnonzero(changed) + 1)]
        same = held and all(held[-1].column(k)[-1] == batch.column(k)[0] for k in keys)
        if held and not same:
            yield pa.Table.from_batches(held)
            held = []
        if len(starts) > 1:
            first = starts[1] if same else 0
            if same:
                yield pa.Table.from_batches([*held, batch.slice(0, first)])
                held = []
            if starts[-1] > first:
                yield pa.Table.from_batches([batch.slice(first, starts[-1] - first)])
            held = [batch.slice(starts[-1])]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def finite_vectors(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector has no null or non-finite component and the length that most such vectors have."""
    whole = rows.filter(F.col(column).isNotNull()).filter(
        F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    usual = whole.groupBy(F.size(column).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return whole.filter(F.size(column) == (usual["n"] if usual else 0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long lists as the rows of a matrix, in the type of their items."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
