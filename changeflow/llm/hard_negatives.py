"""Hard negatives by angular triangle filtering: other labels' vectors that score close to an anchor's positives.

Every vector is rounded to whole numbers and stored with its norm and its angles to a few
reference directions. The angle between two vectors lies between the difference and the sum
of their angles to any direction, so a window of vectors with similar angles has a lowest and
a highest possible score with an anchor. Only windows that can still change an anchor's result
are scored, in exact whole numbers. Blocks of anchors meet blocks of vectors, and each pair
returns only its best rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.llm.tables import finite_vectors, matrix, stored

DIRECTIONS = 8
#: Ranges and vectors that one comparison holds in memory, and vectors whose angles are bounded together.
ANCHOR_BLOCK, VECTOR_BLOCK, WINDOW = 2_000, 20_000, 500
#: Far above the rounding errors of angles (radians) and of scores (share of the norms' product).
ANGLE_SLACK, SCORE_SLACK = 1e-6, 1e-9


def spread_directions(sample: np.ndarray, count: int = DIRECTIONS) -> np.ndarray:
    """Up to `count` unit vectors of the sample, each the one farthest from those before it."""
    units = sample[(sample != 0).any(axis=1)].astype(np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    picked, nearest = [], np.full(len(units), -1.0)
    for _ in range(min(count, len(units))):
        picked.append(units[nearest.argmin()])
        nearest = np.maximum(nearest, units @ picked[-1])
    return np.array(picked) if picked else np.eye(1, sample.shape[1])


def angles_to(directions: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Norms, and angles to each direction; a zero vector counts as upright."""
    vectors = vectors.astype(np.float64)
    norms = np.linalg.norm(vectors, axis=1)
    return norms, np.arccos(np.clip(vectors @ directions.T / np.where(norms > 0, norms, 1)[:, None], -1, 1))


def score_bounds(norms: np.ndarray, angles: np.ndarray, window_norms: np.ndarray, window_angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score that each anchor can have with any vector of a window."""
    low, high = window_angles.min(axis=0), window_angles.max(axis=0)
    narrowest = np.maximum(low - angles, angles - high).max(axis=1).clip(0) - ANGLE_SLACK
    widest = np.minimum(angles + high, 2 * np.pi - angles - low).min(axis=1) + ANGLE_SLACK
    most, least = np.cos(narrowest.clip(0)), np.cos(widest.clip(0, np.pi))
    short, long = window_norms.min(), window_norms.max()
    slack = SCORE_SLACK * norms * long + 1
    return (norms * least * np.where(least > 0, short, long) - slack, norms * most * np.where(most > 0, long, short) + slack)


def whole_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows; through floats while these hold every sum exactly."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64) if largest < 2 ** 53 else a @ b.T


def _best_in_block(wanted: int, same_label: bool):
    """A function that finds, for each range of an anchor, the block's `wanted` best vectors in it."""
    def best(asked: pa.Table, found: pa.Table) -> pa.Table:
        asked, found = asked.combine_chunks(), found.combine_chunks()
        rows = [np.empty(0, np.int64)] * 3
        if len(asked) and len(found):
            anchors, own, least, most = matrix(asked["vector"]), asked["label"].to_numpy(), asked["least"].to_numpy(), asked["most"].to_numpy()
            norms, angles = asked["norm"].to_numpy(), matrix(asked["angles"])
            labels, ids = found["label"].to_numpy(), found["vec_id"].to_numpy()
            vectors, far, turned = matrix(found["vector"]), found["norm"].to_numpy(), matrix(found["angles"])
            order = np.lexsort((*turned.T, turned.argmin(axis=1), labels))
            enough, parts = least.copy(), []
            for window in np.split(order, range(WINDOW, len(order), WINDOW)):
                lowest, highest = score_bounds(norms, angles, far[window], turned[window])
                first, last = labels[window[0]], labels[window[-1]]
                fits = (own >= first) & (own <= last) if same_label else (own != first) | (own != last)
                near = np.flatnonzero(fits & (highest >= enough) & (lowest <= most))
                if not len(near):
                    continue
                # An anchor's ranges follow each other, so each of its vectors is multiplied once.
                _, once, again = np.unique(asked["anchor_id"].to_numpy()[near], return_index=True, return_inverse=True)
                scores = whole_products(anchors[near[once]], vectors[window])[again]
                good = ((own[near, None] == labels[window]) == same_label) & (asked["anchor_id"].to_numpy()[near, None] != ids[window])
                good &= (scores >= enough[near, None]) & (scores <= most[near, None])
                row, at = np.nonzero(good)
                parts.append((near[row], window[at], scores[row, at]))
                if len(window) >= wanted:
                    last_best = np.partition(np.where(good, scores.astype(np.float64), -np.inf), -wanted, axis=1)[:, -wanted]
                    enough[near] = np.maximum(enough[near], last_best)
            if parts:
                row, at, score = (np.concatenate(p) for p in zip(*parts))
                order = np.lexsort((ids[at], -score, row))
                row, at, score = row[order], at[order], score[order]
                top = np.arange(len(row)) - np.searchsorted(row, row) < wanted
                rows = [row[top], at[top], score[top]]
        row, at, score = (pa.array(r) for r in rows)
        return pa.table({"anchor_id": asked["anchor_id"].take(row), "least": asked["least"].take(row), "most": asked["most"].take(row),
                         "vec_id": found["vec_id"].take(at), "score": score})
    return best


def _best(asked: DataFrame, index: DataFrame, vectors: int, wanted: int, same_label: bool) -> DataFrame:
    """For each range of an anchor, its `wanted` best vectors of the same or of other labels: `..., vec_id, score, rank`."""
    blocks, asked_blocks = -(-vectors // VECTOR_BLOCK) or 1, -(-asked.count() // ANCHOR_BLOCK) or 1

    def dealt(rows: DataFrame, key: str, own: str, count: int, other: str, others: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64(key), F.lit(count)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<bigint>"))).groupBy("a", "v"))

    found = (dealt(asked, "anchor_id", "a", asked_blocks, "v", blocks)
             .cogroup(dealt(index, "vec_id", "v", blocks, "a", asked_blocks))
             .applyInArrow(_best_in_block(wanted, same_label), "anchor_id bigint, least double, most double, vec_id bigint, score bigint"))
    order = Window.partitionBy("anchor_id", "least", "most").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= wanted)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30,
                        most_percent: int = 90, scale: int = 256, sample_size: int = 1_000) -> DataFrame:
    """For every anchor and each of its best positives, the best negatives in a band below the positive's score.

    `vectors` has `vec_id, embedding, label`. Components count as `floor(scale * x)`, and a score is the inner
    product of two such vectors. Positives are the anchor's best other rows of its label, negatives the best
    rows of other labels that score `least_percent` to `most_percent` of the positive; ties go to the
    smaller vec_id. Columns: `anchor_id, positive_id, rank, negative_id, positive_score, negative_score`.

    The result is exact: reference directions, picked from up to `sample_size` vectors, only decide what
    need not be scored. Rows with a null vec_id or label, a null vector or null or non-finite components and
    vectors of an unusual length take no part. Of rows that repeat a vec_id, the smallest by label, then vector, counts.
    """
    known = vectors.filter("vec_id is not null and label is not null").withColumn("_anchor", F.coalesce(is_anchor, F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    one = F.min(F.struct(F.col("label").cast("bigint").alias("label"), whole.alias("vector"), "_anchor")).alias("row")
    rows = stored(finite_vectors(known).groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(one).select("vec_id", "row.*"), "whole-vectors")
    sample = rows.select("vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_size).toArrow().column("vector")
    directions = spread_directions(matrix(sample)) if len(sample) else np.zeros((1, 0))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            norms, angles = angles_to(directions, matrix(batch.column("vector")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(norms), pa.array(list(angles), pa.list_(pa.float64()))],
                                             names=[*batch.schema.names, "norm", "angles"])

    index = stored(rows.mapInArrow(measure, "vec_id bigint, label bigint, vector array<bigint>, _anchor boolean, norm double, angles array<double>"),
                   "angles")
    anchors, index = index.filter("_anchor").drop("_anchor").withColumnRenamed("vec_id", "anchor_id"), index.drop("_anchor")
    count = index.count()
    everything = anchors.withColumns({"least": F.lit(float("-inf")), "most": F.lit(float("inf"))})
    pairs = (_best(everything, index, count, positives, True).filter("score >= 0")
             .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
                     F.ceil(F.col("score") * least_percent / F.lit(100)).cast("double").alias("least"),
                     F.floor(F.col("score") * most_percent / F.lit(100)).cast("double").alias("most")))
    pairs = stored(pairs, "positives")
    bands = stored(anchors.join(pairs.select("anchor_id", "least", "most").distinct(), "anchor_id"), "bands")
    return (pairs.join(_best(bands, index, count, negatives, False), ["anchor_id", "least", "most"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
