"""Removal of passages that stand in an earlier document, found as content-defined chunks of lines.

A rolling hash over the hashes of neighbouring lines chooses the boundaries: wherever
`PASSAGE_WORDS` words of whole lines follow each other, the place with the smallest hash is
one. The choice depends on nothing but these lines, so a shared passage has the same
boundaries wherever it stands, whatever was inserted before it. Only around boundaries that
occur more than once are texts compared further.

A passage is a run of lines with `PASSAGE_WORDS` words or more. From every line on, and
up to every line, the shortest run of that many words is one chunk; the chunks over a repeated
boundary extend it to all equal lines around. Chunks are removed everywhere but at their first
occurrence once their bytes are known to be equal. The first occurrence of a line is
never removed, as no earlier chunk can hold it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.tables import WordHashes, mix, stored, unused_name

PASSAGE_WORDS = 50
#: Odd factor between the places of a chunk's lines in its hash, and its inverse modulo 2**64.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def line_chunks(lines: list[str], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First line, line after the last, and hash of each chunk; neighbouring chunks overlap."""
    words = np.fromiter((len(line.split()) for line in lines), np.int64, len(lines))
    before = np.concatenate([[0], np.cumsum(words)])
    if before[-1] < PASSAGE_WORDS:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    filled = np.flatnonzero(words)
    stops = np.searchsorted(before, before[filled] + PASSAGE_WORDS)
    starts = np.searchsorted(before, before[filled + 1] - PASSAGE_WORDS, side="right") - 1
    ahead, back = stops <= len(lines), starts >= 0
    spans = np.unique(np.concatenate([filled[ahead] << 32 | stops[ahead], starts[back] << 32 | filled[back] + 1]))
    first, stop = spans >> 32, spans & 0xFFFFFFFF
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes.of(lines) * _powers(FACTOR, len(lines) - 1), dtype=np.uint64)])
    return first, stop, mix((sums[stop] - sums[first]) * _powers(INVERSE, len(lines))[first])


def boundaries(codes: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The boundary inside each chunk: the smallest rolling hash over two neighbouring lines, or the hash of its only line.

    `codes` are the hashes of the text's lines.
    """
    chosen = codes[first]
    several = stop - first > 1
    if several.any():
        rolling = np.append(mix(codes[:-1] * np.uint64(FACTOR) + codes[1:]), np.uint64(0))
        ends = np.stack([first[several], stop[several] - 1], axis=1).ravel()
        chosen[several] = np.minimum.reduceat(rolling, ends)[::2]
    return chosen


def _boundaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text and boundary, with the chunks over it and whether two of them are alike."""
    hashes = WordHashes()
    for batch in batches:
        rows, chosen, sizes, again, parts = [], [], [], [], []
        for row, text in enumerate(batch.column("text")):
            lines = text.as_py().split("\n")
            first, stop, codes = line_chunks(lines, hashes)
            if not len(first):
                continue
            places = boundaries(hashes.of(lines), first, stop)
            order = np.argsort(places, kind="stable")
            values, starts, counts = np.unique(places[order], return_index=True, return_counts=True)
            _, which, times = np.unique(codes, return_inverse=True, return_counts=True)
            again.append(np.logical_or.reduceat((times[which] > 1)[order], starts))
            rows.append(np.full(len(values), row))
            chosen.append(values)
            sizes.append(counts)
            parts.append((first[order], stop[order], codes[order]))
        if not rows:
            continue
        first, stop, codes = (np.concatenate([p[k] for p in parts]) for k in range(3))
        chunks = pa.StructArray.from_arrays([pa.array(first.astype(np.int32)), pa.array(stop.astype(np.int32)), pa.array(codes.view(np.int64))],
                                            names=["first_line", "stop_line", "hash"])
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(chosen).view(np.int64)),
             pa.array(np.concatenate(again)), pa.ListArray.from_arrays(pa.array(offsets), chunks)],
            names=["doc_id", "boundary", "again", "chunks"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of the chunks listed in `wanted`, as far as the row's text holds them."""
    hashes = WordHashes()
    for batch in batches:
        for doc_id, text, wanted in zip(batch.column("doc_id"), batch.column("text"), batch.column("wanted").to_pylist()):
            lines = text.as_py().split("\n")
            first, stop, codes = line_chunks(lines, hashes)
            held = {(a, c): b for a, b, c in zip(first.tolist(), stop.tolist(), codes.view(np.int64).tolist())}
            known = [w for w in wanted if (w["first_line"], w["hash"]) in held]
            yield pa.RecordBatch.from_arrays(
                [pa.array([doc_id.as_py()] * len(known), batch.column("doc_id").type),
                 pa.array([w["first_line"] for w in known], pa.int32()), pa.array([w["hash"] for w in known], pa.int64()),
                 pa.array([w["is_first"] for w in known], pa.bool_()),
                 pa.array(["\n".join(lines[w["first_line"]:held[w["first_line"], w["hash"]]]) for w in known], pa.string())],
                names=["doc_id", "first_line", "hash", "is_first", "chunk"])


def repeated_passages(documents: DataFrame) -> DataFrame:
    """`doc_id, first_line, hash` of every chunk that repeats an earlier one byte for byte.

    The first occurrence is that with the smallest (doc_id, line); chunks that overlap it
    are no repeats. Hashes alone travel until it is known which repeat: first the boundaries,
    then the chunks over repeated ones, and only repeated chunks' texts are then compared.
    Repeats grow with the documents, so joins with them sort and merge at every size.
    """
    texts = documents.filter("doc_id is not null and text is not null").select("doc_id", "text")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    placed = stored(texts.mapInArrow(_boundaries, f"doc_id {id_type}, boundary bigint, again boolean, "
                                     "chunks array<struct<first_line:int,stop_line:int,hash:bigint>>"), "boundaries")
    repeated = placed.groupBy("boundary").agg(F.count("*").alias("n"), F.max("again").alias("again")).filter("n > 1 or again")
    chunks = stored(placed.join(repeated.select("boundary").hint("merge"), "boundary", "left_semi")
                    .select("doc_id", F.inline("chunks")), "chunks")
    firsts = (chunks.groupBy("hash")
              .agg(F.min(F.struct("doc_id", "first_line", "stop_line")).alias("first"), F.count("*").alias("n"))
              .filter("n > 1").select("hash", "first"))
    is_first = (F.col("doc_id") == F.col("first.doc_id")) & (F.col("first_line") == F.col("first.first_line"))
    apart = (F.col("doc_id") != F.col("first.doc_id")) | (F.col("first_line") >= F.col("first.stop_line"))
    wanted = (chunks.join(firsts.hint("merge"), "hash").filter(is_first | apart)
              .groupBy("doc_id").agg(F.collect_set(F.struct("first_line", "hash", is_first.alias("is_first"))).alias("wanted")))
    found = stored(texts.join(stored(wanted, "repeated-chunks").hint("merge"), "doc_id")
                   .mapInArrow(_texts, f"doc_id {id_type}, first_line int, hash bigint, is_first boolean, chunk string"),
                   "repeated-texts")
    kept = found.filter("is_first").select("hash", F.col("chunk").alias("first_chunk")).dropDuplicates(["hash"])
    return (found.filter("not is_first").join(kept.hint("merge"), "hash").filter(F.col("chunk") == F.col("first_chunk"))
            .select("doc_id", "first_line", "hash").distinct())


def without_chunks(text: str, gone: set[tuple[int, int]], hashes: WordHashes) -> tuple[str, int]:
    """`text` without the chunks in `gone`, as (first line, hash), and the number of passages they made up.

    Lines without words between two removed lines go with them.
    """
    lines = text.split("\n")
    first, stop, codes = line_chunks(lines, hashes)
    cut = np.zeros(len(lines), bool)
    for a, b, code in zip(first.tolist(), stop.tolist(), codes.view(np.int64).tolist()):
        if (a, code) in gone:
            cut[a:b] = True
    filled = [i for i, line in enumerate(lines) if line.strip()]
    for a, b in zip(filled, filled[1:]):
        if cut[a] and cut[b]:
            cut[a:b] = True
    count = int(cut[0]) + int((cut[1:] & ~cut[:-1]).sum())
    return "\n".join(line for line, out in zip(lines, cut.tolist()) if not out), count


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """All rows of `documents` with repeated passages cut from `text`, and `removed_chunks`, their number.

    Every run of equal lines with `PASSAGE_WORDS` words or more that stands in an earlier
    document, or earlier in the same one, is cut. Null and empty texts, and rows without a
    doc_id, stay as they are; rows that repeat a doc_id count as one document.
    An empty table gives an empty one, and a text is read whole in one task, however long. A
    column named `removed_chunks` is replaced; all others are kept.
    """
    gone_lines = unused_name(documents, "removed")
    removed = (repeated_passages(documents).groupBy("doc_id")
               .agg(F.collect_list(F.struct("first_line", "hash")).alias(gone_lines)))
    fields = [f for f in documents.schema.fields if f.name != "removed_chunks"]
    names = [f.name for f in fields]
    joined = (documents.select(*names).join(stored(removed, "removed-chunks").hint("merge"), "doc_id", "left")
              .select(*names, gone_lines))
    schema = documents.select(*names, F.lit(0).alias("removed_chunks")).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            texts, counts = [], []
            for text, gone in zip(batch.column("text").to_pylist(), batch.column(gone_lines).to_pylist()):
                count = 0
                if gone and text is not None:
                    text, count = without_chunks(text, {(g["first_line"], g["hash"]) for g in gone}, hashes)
                texts.append(text)
                counts.append(count)
            columns = [pa.array(texts, batch.column("text").type) if n == "text" else batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int32())], names=[*names, "removed_chunks"])

    return joined.mapInArrow(cut, schema)
