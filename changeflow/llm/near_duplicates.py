"""Near-duplicate documents by DartMinHash signatures and banded joining.

A document is the weighted set of its five-word shingles; a shingle that occurs
n times weighs 1 + log2(n). Two texts are near copies when their weighted
Jaccard similarity is 0.8 or more, and a class is all texts joined by a chain
of such links.

1. Exact copies collapse to one node per distinct text, so thousands of copies
   cost one signature and never meet each other.
2. DartMinHash (Christiani, 2020) throws hashed darts at each shingle's
   weight x rank region and keeps the lowest-ranked dart per coordinate. The
   share of equal coordinates estimates the weighted Jaccard similarity.
3. Texts that agree on all coordinates of a band share a bucket. Inside a
   bucket, signatures are compared in blocks of bounded size, and only the
   strongest links that join its members into trees leave the task.
4. The links are checked on the whole texts. Where one fails, it may have taken the
   place of a true link, so in those buckets all alike texts that are still apart
   are compared in whole.
5. The classes are the connected components of the links that hold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.tables import WordHashes, mix, stored, unused_name, whole_groups, window_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 25, 5
COORDINATES = BANDS * ROWS
#: Darts expected over a text's region: leaves one coordinate of the signature empty in 2 % of texts.
DARTS = COORDINATES * (math.log(COORDINATES) + 4)
#: Estimates of a true 0.8 fall below this about once in 3,000 pairs.
LEAST_ESTIMATE = SIMILARITY - 3.4 * math.sqrt(SIMILARITY * (1 - SIMILARITY) / COORDINATES)
#: Texts of a bucket that one comparison block holds.
BLOCK = 2000
#: Chance that a cell of unit area holds at most n darts, for n = 0, 1, ...
POISSON = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)])


def shingle_weights(text: str, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a text, sorted, and their weights. Fewer than five words make one shingle."""
    words = text.lower().split()
    codes = hashes.of(words)
    found = window_hashes(codes, min(SHINGLE_WORDS, len(codes))) if len(codes) else codes
    shingles, counts = np.unique(found, return_counts=True)
    return shingles, 1 + np.log2(counts)


def _unit(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)) * (1.0 / (1 << 53))


def dart_signature(elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The lowest-ranked dart of each coordinate over a weighted set; 0 where no dart fell.

    The plane of weight x rank over every element is cut into unit cells, each
    with a Poisson number of darts drawn from the element's hash, so two sets
    see the same darts wherever their regions overlap.
    """
    reach = DARTS / weights.sum()
    ranks = math.ceil(reach)
    cells = np.ceil(weights).astype(np.int64) * ranks
    element = np.repeat(np.arange(len(elements)), cells)
    within = np.arange(len(element)) - np.repeat(np.cumsum(cells) - cells, cells)
    level, rank = within // ranks, within % ranks
    seed = mix(elements[element] + mix((level << 32 | rank).astype(np.uint64) + np.uint64(1)))
    thrown = np.searchsorted(POISSON, _unit(seed), side="right")
    cell = np.repeat(np.arange(len(seed)), thrown)
    number = np.arange(len(cell)) - np.repeat(np.cumsum(thrown) - thrown, thrown)
    dart = mix(seed[cell] + number.astype(np.uint64) + np.uint64(1))
    height = level[cell] + _unit(mix(dart + np.uint64(1)))
    at = rank[cell] + _unit(mix(dart + np.uint64(2)))
    inside = (height <= weights[element[cell]]) & (at <= reach)
    dart, at = dart[inside], at[inside]
    dart = dart[np.argsort(-at)]
    signature = np.zeros(COORDINATES, np.uint64)
    signature[(dart % np.uint64(COORDINATES)).astype(np.int64)] = dart
    return signature


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        bands, marks = [], []
        for text in batch.column("text"):
            elements, weights = shingle_weights(text.as_py(), hashes)
            if len(elements):
                darts = dart_signature(elements, weights)
                keys = window_hashes(darts, ROWS)[::ROWS] + np.arange(BANDS, dtype=np.uint64)
                bands.append(keys.view(np.int64))
                marks.append((mix(darts) >> np.uint64(56)).astype(np.uint8).tobytes())
            else:
                bands.append(None)
                marks.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("node"), pa.array(bands, pa.list_(pa.int64())),
             pa.array(marks, pa.binary())], names=["doc_id", "node", "bands", "marks"])


def strongest_links(keys: np.ndarray, marks: np.ndarray, across: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Row pairs that join alike rows of each key into trees, most similar pairs first.

    `keys` are sorted, `marks` holds one signature byte per coordinate. Two rows
    count as alike when enough of their coordinates agree.
    """
    last = np.searchsorted(keys, keys, side="right")
    rows, pairs = np.arange(len(keys)), []
    for step in range(1, int((last - rows).max(initial=1))):
        rows = rows[rows + step < last[rows]]
        for part in np.array_split(rows, len(rows) // 100_000 + 1):
            agree = (marks[part] == marks[part + step]).mean(axis=1)
            alike = (agree - 1 / 256) / (1 - 1 / 256) >= LEAST_ESTIMATE
            pairs.append(np.stack([part[alike], part[alike] + step, (agree[alike] * COORDINATES).round()]).astype(np.int64))
    if not pairs:
        return []
    found = np.concatenate(pairs, axis=1)
    found = found[:, np.argsort(-found[2], kind="stable")]
    root = list(range(len(keys)))

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    kept = []
    for a, b in zip(found[0].tolist(), found[1].tolist()):
        if (x := top(a)) != (y := top(b)):
            root[max(x, y)] = min(x, y)
            kept.append((a, b))
    return kept


def _bucket_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, ["band", "low", "high"]):
        band, low, high = (table.column(c).to_numpy() for c in ("band", "low", "high"))
        new = np.ones(len(band), bool)
        new[1:] = (band[1:] != band[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
        marks = np.frombuffer(b"".join(table.column("marks").to_pylist()), np.uint8).reshape(-1, COORDINATES)
        links = strongest_links(np.cumsum(new), marks)
        node = table.column("node").combine_chunks()
        a, b = (pa.array([x[k] for x in links], pa.int64()) for k in (0, 1))
        yield pa.RecordBatch.from_arrays([node.take(a), node.take(b), table.column("band").combine_chunks().take(a)],
                                         names=["a", "b", "band"])


def apart(band: int, labels: np.ndarray, marks: np.ndarray, bands: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each row of a bucket with the later rows that look alike but have another label.

    A pair is left to the first bucket that it shares. `labels` may change between steps.
    """
    for x in range(len(labels) - 1):
        rest = np.flatnonzero(labels[x + 1:] != labels[x]) + x + 1
        agree = (marks[rest] == marks[x]).mean(axis=1)
        rest = rest[(agree - 1 / 256) / (1 - 1 / 256) >= LEAST_ESTIMATE]
        if len(rest):
            rest = rest[bands[x][(bands[rest] == bands[x]).argmax(axis=1)] == band]
        if len(rest):
            yield x, rest


def true_links(texts: list[str], labels: np.ndarray, pairs: Iterator[tuple[int, np.ndarray]]) -> list[tuple[int, int]]:
    """Those of `pairs` that are near copies and join two labels; joined labels become one."""
    hashes = WordHashes()
    sets = [shingle_weights(text, hashes) for text in texts]
    known, places = np.unique(np.concatenate([e for e, _ in sets]), return_inverse=True)
    places = np.split(places, np.cumsum([len(e) for e, _ in sets])[:-1])
    totals, row, links = np.array([w.sum() for _, w in sets]), np.zeros(len(known)), []
    for x, others in pairs:
        row[places[x]] = sets[x][1]
        for y in others.tolist():
            if labels[x] != labels[y]:
                shared = np.minimum(row[places[y]], sets[y][1]).sum()
                if shared / (totals[x] + totals[y] - shared) >= SIMILARITY:
                    links.append((x, y))
                    labels[labels == labels[y]] = labels[x]
        row[places[x]] = 0
    return links


def _bucket_rest(with_text: bool):
    """A mapInArrow function that emits the members of buckets that have pairs apart, or the true links among them."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["band", "low", "high"]):
            keys = np.stack([table.column(c).to_numpy().astype(np.int64) for c in ("band", "low", "high")])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), table.num_rows]):
                group = table.slice(start, stop - start).combine_chunks()
                labels = np.unique(np.array([x.hex() for x in group.column("root").to_pylist()]), return_inverse=True)[1]
                marks = np.frombuffer(b"".join(group.column("marks").to_pylist()), np.uint8).reshape(-1, COORDINATES)
                bands = np.array(group.column("bands").to_pylist(), np.int64)
                pairs = apart(int(keys[0, start]), labels, marks, bands)
                if with_text:
                    links = true_links(group.column("text").to_pylist(), labels, pairs)
                    a, b = (group.column("node").take(pa.array([x[k] for x in links], pa.int64())) for k in (0, 1))
                    yield from pa.table({"a": a, "b": b}).to_batches()
                else:
                    found = np.zeros(len(labels), bool)
                    for x, others in pairs:
                        found[x] = found[others] = True
                    yield from group.filter(pa.array(found)).to_batches()
    return emit


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        keep = [weighted_jaccard(a.as_py(), b.as_py(), hashes) >= SIMILARITY
                for a, b in zip(batch.column("text_a"), batch.column("text_b"))]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def weighted_jaccard(a: str, b: str, hashes: WordHashes) -> float:
    """Shared shingle weight over total shingle weight of two texts; 0 when neither has words."""
    (x, wx), (y, wy) = shingle_weights(a, hashes), shingle_weights(b, hashes)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    shared = np.minimum(wx[i], wy[j]).sum()
    return float(shared / total) if (total := wx.sum() + wy.sum() - shared) else 0.0


def components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node of its component, as (node, root).

    Alternates large-star and small-star steps (Kiveris et al., 2014), which need
    a number of rounds that grows with the logarithm of the component size. Each
    round is stored, so plans stay short and no link reaches Spark's driver.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a <> b").distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.filter("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = stored(small.select("e.*").filter("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def _rooted(documents: DataFrame) -> DataFrame:
    """`doc_id`, the hash `node` of its text and the hash `root` that names its class, one row per document."""
    texts = (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
             .withColumn("node", F.unhex(F.md5("text"))))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    signed = stored(texts.mapInArrow(_signatures, f"doc_id {id_type}, node binary, bands array<bigint>, marks binary"),
                    "signatures")
    copies = signed.select("doc_id", "node")
    distinct = signed.filter("marks is not null").select("node", "bands", "marks").dropDuplicates(["node"])

    member = distinct.select("node", F.explode("bands").alias("band"))
    shared = member.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    bucket = ["band", "low", "high"]

    def dealt(buckets: DataFrame, nodes: DataFrame) -> DataFrame:
        """The members of `buckets` in blocks, with the columns of `nodes`, sorted by block."""
        return (member.join(buckets, "band")
                .select("node", "band", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
                .select("node", "band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
                .join(nodes, "node").repartition(*bucket).sortWithinPartitions(*bucket, "node"))

    links = dealt(shared, distinct.select("node", "marks")).mapInArrow(_bucket_links, "a binary, b binary, band bigint")
    links = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "band").distinct(), "candidates")

    firsts = copies.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    named = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    bodies = (texts.filter("doc_id is not null").unionByName(texts.filter("doc_id is null").dropDuplicates(["node"]))
              .select("node", named.alias("name"), "text"))
    firsts = firsts.select("node", named.alias("name"))
    ends = links.select("a", "b").distinct().select("a", "b", F.explode(F.array("a", "b")).alias("node")).join(firsts, "node")
    pairs = (ends.join(bodies, ["name", "node"]).groupBy("a", "b")
             .agg(F.min("text").alias("text_a"), F.max("text").alias("text_b")))
    held = stored(pairs.mapInArrow(_similar, "a binary, b binary"), "true-links")
    roots = components(held)

    doubtful = links.join(held, ["a", "b"], "left_anti").select("band").distinct().join(shared, "band")
    labelled = distinct.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    rest = dealt(doubtful, labelled)
    rest = stored(rest.mapInArrow(_bucket_rest(False), rest.schema), "texts-apart")
    whole = (rest.select("node").distinct().join(firsts, "node").join(bodies, ["name", "node"])
             .groupBy("node").agg(F.min("text").alias("text")))
    more = (rest.join(whole, "node").repartition(*bucket).sortWithinPartitions(*bucket, "node")
            .mapInArrow(_bucket_rest(True), "a binary, b binary"))
    more = stored(more, "more-links")
    if not more.isEmpty():
        roots = components(more.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))
    return copies.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """One row per document: `doc_id`, `text_id` and its near-duplicate class `class_id`.

    `class_id` is the smallest doc_id of the class, null when none of its rows has one; a
    document like no other is a class of its own. A null text counts as empty, and all
    empty texts are exact copies. Texts without words link only to exact copies. Rows that
    repeat a doc_id are kept and classed by their own text. Other columns are ignored, and an
    empty table gives an empty one. A text is read whole in one task, however long.

    Signatures propose the links, so a few are missed: of pairs that are exactly 0.8 alike, one
    in 20,000 shares no band and one in 3,000 has too low an estimate in all it shares. Both
    chances fall fast with the similarity, and other links of the class often make up for a missed one.
    """
    classed = _rooted(documents)
    named = classed.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return classed.join(named, "root").select("doc_id", F.hex("node").alias("text_id"), "class_id")


def keep_one_per_class(documents: DataFrame) -> DataFrame:
    """The document with the smallest doc_id of every near-duplicate class, with all its columns.

    Classes are told apart by their texts, so unrelated documents that share a doc_id, or
    have none, are all kept. Rows that repeat both id and text count once.
    """
    first = _rooted(documents).groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "node")).alias("first"))
    name, text_id = key = [unused_name(documents, "name"), unused_name(documents, "text_id")]
    marked = documents.withColumns({name: F.coalesce(F.col("doc_id").cast("string"), F.lit("")),
                                    text_id: F.unhex(F.md5(F.coalesce("text", F.lit(""))))})
    first = first.select(F.coalesce(F.col("first.doc_id").cast("string"), F.lit("")).alias(name), F.col("first.node").alias(text_id))
    return marked.join(first, key, "left_semi").dropDuplicates(key).drop(*key)
