"""Language identification with interpolated Kneser-Ney character models.

Each language has a character trigram model. The models share sorted arrays of
n-gram hashes, with one column of log probabilities per language, so a text is
scored for all languages by one binary search per character. The language with
the lowest cross-entropy per character wins. A text is rejected when it fits even
its best language less well than the middle between that language's worst
calibration text and random characters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.llm.tables import kept_in_worker, stored

ORDER = 3
DISCOUNT = 0.75
#: Characters scored at a time, which bounds the memory a long text takes.
SLICE = 1 << 20
UNDETERMINED = "und"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SPACE = ord(" ")


def _letter_table() -> np.ndarray:
    """True for the code points that are letters or marks inside words."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letters(text: str, known: np.ndarray) -> np.ndarray:
    """Code points of the lower-cased text with every run of other characters made one space."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(known[codes], codes, _SPACE).astype(np.uint64)
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != _SPACE) | (codes[:-1] != _SPACE)
    return codes[keep]


def ngram_hashes(codes: np.ndarray, order: int) -> np.ndarray:
    """Hash of the `order` characters that end at each position from `order - 1` on."""
    count = max(0, len(codes) - order + 1)
    total = np.zeros(count, np.uint64)
    for k in range(order):
        total = total * _FACTOR + codes[k:k + count] + np.uint64(1)
    return total


@dataclass
class LanguageModels:
    """`grams[k]` are sorted hashes of (k+1)-grams, `scores[k]` their log probability per language,
    `contexts[k]` and `backoff[k]` the log weight a k-gram context passes to the next lower order."""

    languages: list[str]
    grams: list[np.ndarray]
    scores: list[np.ndarray]
    contexts: list[np.ndarray]
    backoff: list[np.ndarray]
    unseen: float
    limits: np.ndarray | None = None

    def log_probabilities(self, codes: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Per language, the log probability of each character from position `order - 1` on."""
        hashes = ngram_hashes(codes, order)
        at = np.minimum(np.searchsorted(self.grams[order - 1], hashes), len(self.grams[order - 1]) - 1)
        result = self.scores[order - 1][at]
        missing = np.flatnonzero(self.grams[order - 1][at] != hashes)
        if not len(missing):
            return result
        if order == 1:
            result[missing] = self.unseen + self.backoff[0][0]
            return result
        tail = np.lib.stride_tricks.sliding_window_view(codes, order)[missing]
        lower = np.concatenate([self._single(row_codes) for row_codes in np.array_split(tail[:, 1:], len(tail) // SLICE + 1)])
        context = np.zeros(len(tail), np.uint64)
        for k in range(order - 1):
            context = context * _FACTOR + tail[:, k] + np.uint64(1)
        known = self.contexts[order - 1]
        at = np.minimum(np.searchsorted(known, context), len(known) - 1)
        weight = np.where((known[at] == context)[:, None], self.backoff[order - 1][at], 0.0)
        result[missing] = lower + weight
        return result

    def _single(self, windows: np.ndarray) -> np.ndarray:
        """Log probability of the last character of each separate window."""
        order = windows.shape[1]
        flat = self.log_probabilities(windows.reshape(-1), order)
        return flat[::order]

    def entropy(self, text: str, known: np.ndarray) -> np.ndarray | None:
        """Nats per character for each language; None when the text has no letters."""
        total, count = np.zeros(len(self.languages)), 0
        for start in range(0, len(text), SLICE):
            codes = letters(text[max(0, start - ORDER):start + SLICE], known)
            if len(codes) and (codes != _SPACE).any():
                pad = np.full(ORDER - 1, _SPACE, np.uint64)
                scores = self.log_probabilities(np.concatenate([pad, codes]))
                total -= scores.sum(axis=0)
                count += len(scores)
        return total / count if count else None

    def recognises(self, text: str | None, known: np.ndarray) -> bool:
        """Whether the text has letters and fits its best language about as well as calibration texts do."""
        h = self.entropy(text, known) if text and self.languages else None
        return h is not None and bool(h.min() <= self.limits[h.argmin()])


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = kept_in_worker(_letter_table)
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            codes = letters(text, known)
            windows = np.lib.stride_tricks.sliding_window_view(
                np.concatenate([np.full(ORDER - 1, _SPACE, np.uint64), codes]), ORDER)
            grams, counts = np.unique(windows.astype(np.int32), axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams), pa.string()), pa.array(list(grams), pa.list_(pa.int32())), pa.array(counts, pa.int64())],
                names=["lang", "gram", "n"])


def kneser_ney(languages: list[str], counts: list[dict[tuple[int, ...], int]]) -> LanguageModels:
    """Interpolated Kneser-Ney models from each language's counts of `ORDER`-grams.

    Lower orders count the distinct characters seen before an n-gram instead of its
    occurrences, and every order passes its discounted mass to the next lower one.
    """
    levels: list[list[dict]] = []
    for top in counts:
        by_order = [top]
        while len(next(iter(by_order[0]))) > 1:
            lower: dict[tuple[int, ...], int] = {}
            for gram in by_order[0]:
                lower[gram[1:]] = lower.get(gram[1:], 0) + 1
            by_order.insert(0, lower)
        levels.append(by_order)
    alphabet = {g[0] for by_order in levels for g in by_order[0]}
    uniform = 1.0 / (len(alphabet) + 1)
    totals = []
    for by_order in levels:
        sums = []
        for grams in by_order:
            context: dict[tuple[int, ...], tuple[int, int]] = {}
            for gram, n in grams.items():
                total, kinds = context.get(gram[:-1], (0, 0))
                context[gram[:-1]] = total + n, kinds + 1
            sums.append(context)
        totals.append(sums)

    def probability(model: int, gram: tuple[int, ...]) -> float:
        if not gram:
            return uniform
        lower = probability(model, gram[1:])
        seen = totals[model][len(gram) - 1].get(gram[:-1])
        if seen is None:
            return lower
        total, kinds = seen
        n = levels[model][len(gram) - 1].get(gram, 0)
        return max(n - DISCOUNT, 0) / total + DISCOUNT * kinds / total * lower

    def hashed(grams: list[tuple[int, ...]]) -> np.ndarray:
        table = np.array(grams, np.uint64).reshape(len(grams), -1)
        total = np.zeros(len(grams), np.uint64)
        for k in range(table.shape[1]):
            total = total * _FACTOR + table[:, k] + np.uint64(1)
        return total

    models, empty = range(len(languages)), 0.0
    result = LanguageModels(languages, [], [], [], [], math.log(uniform))
    for order in range(1, ORDER + 1):
        grams = sorted({g for by_order in levels for g in by_order[order - 1]})
        keys = hashed(grams)
        by_hash = np.argsort(keys)
        scores = np.array([[math.log(probability(m, g)) for m in models] for g in grams])
        result.grams.append(keys[by_hash])
        result.scores.append(scores[by_hash])
        contexts = sorted({c for sums in totals for c in sums[order - 1]})
        keys = hashed(contexts)
        by_hash = np.argsort(keys)
        weights = np.array([[math.log(DISCOUNT * s[1] / s[0]) if (s := totals[m][order - 1].get(c)) else empty
                             for m in models] for c in contexts])
        result.contexts.append(keys[by_hash])
        result.backoff.append(weights[by_hash])
    return result


def fit_languages(labelled: DataFrame, texts_per_language: int = 500) -> LanguageModels:
    """Models for every non-null `lang` of `labelled`, learnt from its `text`.

    Up to `texts_per_language` different texts of a language are picked by a hash of the text:
    four in five teach its model, the fifth calibrates its rejection limit. A language
    with fewer than five texts rejects nothing. Null texts and texts without letters
    are ignored; without any usable text there are no models and every text is
    undetermined.
    """
    texts = labelled.filter("lang is not null").select("lang", "text", F.xxhash64("text").alias("hash"))
    # Only hashes are ranked: whole texts of one language would all meet in one task.
    hashes = texts.filter(F.col("text").rlike(r"\p{L}")).select("lang", "hash").distinct()
    chosen = (hashes.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("hash")))
              .filter(F.col("n") <= texts_per_language))
    picked = stored(texts.join(F.broadcast(chosen), ["lang", "hash"]).groupBy("lang", "n").agg(F.min("text").alias("text")),
                    "language-sample")
    rows = (picked.filter("n % 5 <> 0").select("lang", "text").mapInArrow(_count_ngrams, "lang string, gram array<int>, n bigint")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    counts: dict[str, dict[tuple[int, ...], int]] = {}
    for lang, gram, n in zip(*(rows.column(c).to_pylist() for c in ("lang", "gram", "n"))):
        counts.setdefault(lang, {})[tuple(gram)] = n
    languages = sorted(counts)
    if not languages:
        return LanguageModels([], [], [], [], [], 0.0)
    models = kneser_ney(languages, [counts[x] for x in languages])

    def entropies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = kept_in_worker(_letter_table)
        for batch in batches:
            values = [float(models.entropy(t, known).min()) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(values, pa.float64())], names=["lang", "h"])

    worst = (picked.filter("n % 5 = 0").select("lang", "text")
             .mapInArrow(entropies, "lang string, h double").groupBy("lang").agg(F.max("h").alias("h")).collect())
    limits = {r["lang"]: (r["h"] - models.unseen) / 2 for r in worst}
    models.limits = np.array([limits.get(x, math.inf) for x in languages])
    return models


def predict_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """One row per row of `documents`: `doc_id, lang_pred, score, entropy, rejected`.

    `score` is the chosen language's share of the models' likelihoods per text.
    Null texts and texts without letters give `und`, score 0 and no entropy, and are
    rejected. Ties go to the language first in alphabetical order. Only `text` is
    read; other columns never influence a prediction.
    """
    names = ["doc_id", "lang_pred", "score", "entropy", "rejected"]
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = kept_in_worker(_letter_table)
        for batch in batches:
            rows: list[tuple] = []
            for text in batch.column("text"):
                value = text.as_py()
                h = models.entropy(value, known) if value and models.languages else None
                if h is None:
                    rows.append((UNDETERMINED, 0.0, None, True))
                    continue
                best = int(h.argmin())
                share = 1 / np.exp(np.clip((h[best] - h) * len(value), -700, 0)).sum()
                rows.append((models.languages[best], float(share), float(h[best]), bool(h[best] > models.limits[best])))
            columns = zip(*rows) if rows else [[]] * 4
            types = [pa.string(), pa.float64(), pa.float64(), pa.bool_()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))], names=names)

    return documents.select("doc_id", "text").mapInArrow(
        predict, f"doc_id {id_type}, lang_pred string, score double, entropy double, rejected boolean")


def keep_recognised(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """The rows of `documents` whose text is not rejected, with all their columns."""
    schema, fields = documents.schema, documents.columns

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = kept_in_worker(_letter_table)
        for batch in batches:
            yield batch.select(fields).filter(pa.array(
                [models.recognises(t.as_py(), known) for t in batch.column("text")], pa.bool_()))

    return documents.mapInArrow(keep, schema)
