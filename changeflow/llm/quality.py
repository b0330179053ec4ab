"""Text quality scores from histogram gradient-boosted trees over document statistics.

Trees are grown on binned statistics of a bounded sample of labelled texts. All
trees have the same depth and are stored as flat arrays, so a batch of texts walks
every tree at once with a few numpy operations per level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 64
DEPTH = 4
TREES = 80
RATE = 0.15
#: Weight of the penalty on large leaf values.
SMOOTHING = 1.0

_BYTES = np.arange(256)
_CLASSES = {
    "lower": (_BYTES >= 97) & (_BYTES <= 122), "upper": (_BYTES >= 65) & (_BYTES <= 90), "digit": (_BYTES >= 48) & (_BYTES <= 57),
    "space": np.isin(_BYTES, [9, 10, 13, 32]), "stop": np.isin(_BYTES, list(b".,;:?'\"")), "other": _BYTES >= 128,
}
STATISTICS = [*(f"{name} share" for name in _CLASSES), "symbol share", "log bytes", "log words", "mean word length",
              "distinct word share", "words per line", "distinct line share", "longest word", "commonest byte share"]


def document_statistics(text: str) -> list[float]:
    """The values of `STATISTICS` for a text; an empty one has only zeros."""
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    size = int(counts.sum())
    if not size:
        return [0.0] * len(STATISTICS)
    shares = [counts[mask].sum() / size for mask in _CLASSES.values()]
    words, lines = text.split(), text.split("\n")
    many = max(1, len(words))
    return [*shares, 1 - sum(shares), np.log1p(size), np.log1p(len(words)), (len(text) - len(words)) / many,
            len(set(words)) / many, len(words) / len(lines), len(set(lines)) / len(lines),
            max(map(len, words), default=0), counts[_BYTES != 32].max() / size]


@dataclass
class BoostedTrees:
    """`features` and `thresholds` hold every tree's inner nodes level by level, `leaves` its values."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        trees = np.arange(len(self.features))
        node = np.zeros((len(x), len(trees)), np.int64)
        for _ in range(DEPTH):
            right = np.take_along_axis(x, self.features[trees, node], axis=1) > self.thresholds[trees, node]
            node = 2 * node + 1 + right
        total = self.base + self.leaves[trees, node - (2 ** DEPTH - 1)].sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def fit_trees(x: np.ndarray, y: np.ndarray) -> BoostedTrees:
    """Boosted trees for 0/1 labels under logistic loss; rows of one label only give that label's share."""
    rate = np.clip(y.mean() if len(y) else 0.5, 1e-6, 1 - 1e-6)
    base = float(np.log(rate / (1 - rate)))
    inner = 2 ** DEPTH - 1
    model = BoostedTrees(np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, inner + 1)), base)
    if not len(y):
        return model
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)], axis=1)
    offsets = np.arange(x.shape[1]) * BINS
    total = np.full(len(y), base)
    for tree in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(DEPTH):
            first, width = 2 ** level - 1, x.shape[1] * BINS
            cell = ((node - first)[:, None] * width + offsets + binned).ravel()
            shape = (2 ** level, x.shape[1], BINS)
            g, h = (np.bincount(cell, np.repeat(v, x.shape[1]), 2 ** level * width).reshape(shape).cumsum(axis=2) for v in (slope, curve))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + SMOOTHING) + (all_g - g) ** 2 / (all_h - h + SMOOTHING) - all_g ** 2 / (all_h + SMOOTHING)
            best = gain.reshape(2 ** level, -1).argmax(axis=1)
            for k, at in enumerate(best):
                feature, cut = divmod(int(at), BINS)
                if cut < len(edges[feature]) and gain[k, feature, cut] > 1e-9:
                    model.features[tree, first + k], model.thresholds[tree, first + k] = feature, edges[feature][cut]
            right = x[np.arange(len(y)), model.features[tree, node]] > model.thresholds[tree, node]
            node = 2 * node + 1 + right
        leaf = node - inner
        g, h = (np.bincount(leaf, v, inner + 1) for v in (slope, curve))
        model.leaves[tree] = RATE * g / (h + SMOOTHING)
        total += model.leaves[tree][leaf]
    return model


def fit_quality(documents: DataFrame, labels: DataFrame, sample_size: int = 20_000) -> BoostedTrees:
    """Trees that tell `labels.quality` 1 from 0, learnt from up to `sample_size` labelled texts picked by hash.

    The sample's ids are sent to the tasks that read `documents`, 16 bytes for each. Null
    labels are ignored and null texts count as empty.
    """
    sample = (labels.filter("doc_id is not null and quality is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_size))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [document_statistics(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.list_(pa.float64())), batch.column("quality").cast(pa.int32())],
                                             names=["x", "quality"])

    rows = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "quality") \
        .mapInArrow(measure, "x array<double>, quality int").toArrow()
    x = np.array(rows.column("x").to_pylist(), np.float64).reshape(-1, len(STATISTICS))
    return fit_trees(x, rows.column("quality").to_numpy().astype(np.float64))


def score_quality(documents: DataFrame, model: BoostedTrees, threshold: float = 0.3) -> DataFrame:
    """One row per row of `documents`: `doc_id, score, predicted`, the latter 1 from `threshold` on.

    Only `text` is read; null counts as empty, and an empty text has a score like any other.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([document_statistics(t.as_py() or "") for t in batch.column("text")], np.float64).reshape(-1, len(STATISTICS))
            values = model.scores(x)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values), pa.array((values >= threshold).astype(np.int32))],
                                             names=["doc_id", "score", "predicted"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double, predicted int")
