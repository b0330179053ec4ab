"""Approximate nearest neighbours with an inverted multi-index.

The two halves of every vector are quantised separately, so K centroids per half
give K x K cells. A query visits the cells in the order of its summed distance to
their centroid pairs, taken from a heap, until they hold enough vectors, and these
are ranked by their exact distance. The index is stored in blocks of neighbouring cells.
A query is sent only to the blocks that hold a cell it visits, with the distance of the
last cell; each block ranks its entries within reach and returns only the nearest. Equal
vectors share one entry.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.llm.tables import stored

CENTROIDS = 128
#: Queries and index entries that one comparison holds in memory, on average.
QUERY_BLOCK, INDEX_BLOCK = 2_000, 20_000


def fit_halves(sample: np.ndarray, centroids: int = CENTROIDS, rounds: int = 15) -> list[np.ndarray]:
    """K-means centroids of the first and the second half of the sample's columns."""
    middle, books = sample.shape[1] // 2, []
    for half in (sample[:, :middle], sample[:, middle:]):
        book = half[np.random.default_rng(0).permutation(len(half))[:centroids]].copy()
        for _ in range(rounds):
            nearest = square_distances(half, book).argmin(axis=1)
            counts = np.bincount(nearest, minlength=len(book))
            for k in np.flatnonzero(counts):
                book[k] = half[nearest == k].mean(axis=0)
        books.append(book)
    return books


def square_distances(x: np.ndarray, book: np.ndarray) -> np.ndarray:
    return (x * x).sum(axis=1)[:, None] - 2 * x @ book.T + (book * book).sum(axis=1)


def visiting_order(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """All pairs of positions in the order of the sum of their distances."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap = [(first[a[0]] + second[b[0]], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(a[i]), int(b[j])
        if j + 1 < len(b):
            heapq.heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (first[a[i + 1]] + second[b[0]], i + 1, 0))


def cell_blocks(sizes: dict[int, int], block: int) -> dict[int, tuple[int, int]]:
    """First and last block of each cell when cells, in their order, fill blocks of `block` entries; large ones take several."""
    blocks, before = {}, 0
    for cell, size in sorted(sizes.items()):
        blocks[cell] = before // block, (before + size - 1) // block
        before += size
    return blocks


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, is_query: Column, neighbours: int = 10, candidate_share: float = 0.4,
                       sample_size: int = 20_000, least_candidates: int = 1000, index_block: int = INDEX_BLOCK) -> DataFrame:
    """For every query row its nearest other rows found: `query_id, rank, vec_id, score`.

    `score` is the Euclidean distance of the original vectors in double precision; ties go to
    the smaller vec_id. Centroids are fitted on up to `sample_size` vectors picked by hash; all
    vectors are indexed, and a query ranks the nearest cells' entries until they are
    `candidate_share` of all and at least `least_candidates`. Vectors in clear clusters need a far
    smaller share than evenly spread ones for the same recall, and a smaller share reads less of the index. Null and zero vectors, vectors with null or non-finite components and vectors whose
    length is not the table's usual one take no part. Rows without a vec_id are left out; rows
    that repeat a vec_id with the same vector count once. Other columns are ignored, and a table
    without valid vectors gives no rows.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    valid = (vectors.filter("vec_id is not null").filter(finite).filter(F.exists("embedding", lambda x: x != 0))
             .withColumn("_query", is_query).select("vec_id", "embedding", "_query").distinct())
    usual = valid.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = usual["n"] if usual else 0
    valid = valid.filter(F.size("embedding") == length)

    # Only the smallest ids of equal vectors can be among a query's nearest, one of them perhaps the query itself.
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    entries = stored(valid.withColumn("_n", F.row_number().over(equal)).filter(F.col("_n") <= neighbours + 1)
                     .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "distinct-vectors")
    picked = entries.select("embedding").orderBy(F.xxhash64("embedding")).limit(sample_size).toArrow().column("embedding")
    books = fit_halves(_matrix(picked.combine_chunks())) if len(picked) else [np.zeros((1, 0))] * 2
    half, width = length // 2, len(books[1])
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    item_type = vectors.schema["embedding"].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("embedding"))
            cells = square_distances(x[:, :half], books[0]).argmin(axis=1) * width + square_distances(x[:, half:], books[1]).argmin(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells.astype(np.int32))], names=[*batch.schema.names, "cell"])

    index = stored(entries.mapInArrow(place, f"embedding {item_type}, ids array<{id_type}>, cell int"), "multi-index")
    held = dict(index.groupBy("cell").count().toPandas().itertuples(index=False))
    entry_count = sum(held.values())
    least = max(least_candidates, candidate_share * entry_count)
    blocks = cell_blocks(held, index_block)

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            limits, visited = [], []
            for x in _matrix(batch.column("wanted")):
                (first,), (second,) = (square_distances(x[None, part], book) for part, book in zip((slice(half), slice(half, None)), books))
                found, met = 0, set()
                for a, b in visiting_order(first, second):
                    if size := held.get(a * width + b):
                        found += size
                        met.add(blocks[a * width + b])
                    if found >= least:
                        break
                limits.append(first[a] + second[b])
                visited.append(sorted({block for low, high in met for block in range(low, high + 1)}))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(limits, pa.float64()), pa.array(visited, pa.list_(pa.int32()))],
                                             names=[*batch.schema.names, "limit", "blocks"])

    def rank_blocks(found: pa.Table, asked: pa.Table) -> pa.Table:
        x, cells = _matrix(found.column("embedding").combine_chunks()), found.column("cell").to_numpy()
        ids, rows, picks, scores = found.column("ids"), [], [], []
        smallest = np.array([i[0].as_py() for i in ids])
        wanted = _matrix(asked.column("wanted").combine_chunks()) if len(found) else []
        for row, (q, limit) in enumerate(zip(wanted, asked.column("limit").to_numpy())):
            (first,), (second,) = (square_distances(q[None, part], book) for part, book in zip((slice(half), slice(half, None)), books))
            near = np.flatnonzero(first[cells // width] + second[cells % width] <= limit + 1e-9)
            score = np.sqrt(((x[near] - q) ** 2).sum(axis=1))
            best = np.lexsort((smallest[near], score))[:neighbours + 1]
            rows += [row] * len(best)
            picks.append(near[best])
            scores.append(score[best])
        taken = pa.array(np.concatenate(picks) if picks else [], pa.int64())
        return pa.table({"first_id": asked.column("first_id").take(pa.array(rows, pa.int64())), "ids": ids.take(taken),
                         "score": pa.array(np.concatenate(scores) if scores else [], pa.float64())})

    queries = (valid.filter("_query").select(F.col("vec_id").alias("query_id"), "embedding")
               .join(entries, "embedding").select("query_id", F.col("ids")[0].alias("first_id"), "embedding"))
    wanted = queries.select("first_id", F.col("embedding").alias("wanted")).dropDuplicates(["first_id"])
    asked = stored(wanted.mapInArrow(reach, f"first_id {id_type}, wanted {item_type}, limit double, blocks array<int>"), "queries")

    # Each block meets its queries in parts of bounded size, and is read once for each part.
    sent = asked.select("first_id", "wanted", "limit", F.explode("blocks").alias("block"))
    parts = sent.groupBy("block").agg(F.ceil(F.count("*") / QUERY_BLOCK).cast("int").alias("parts"))
    places = vectors.sparkSession.createDataFrame([(c, low, high) for c, (low, high) in blocks.items()], "cell int, low int, high int")
    block = F.col("low") + F.pmod(F.xxhash64("embedding"), F.col("high") - F.col("low") + 1).cast("int")
    entries_by_part = (index.join(F.broadcast(places), "cell").select("embedding", "ids", "cell", block.alias("block")).join(parts, "block")
                       .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts"))
    queries_by_part = (sent.join(parts, "block").withColumn("part", F.pmod(F.xxhash64("first_id"), F.col("parts")).cast("int")).drop("parts"))
    ranked = (entries_by_part.groupBy("block", "part").cogroup(queries_by_part.groupBy("block", "part"))
              .applyInArrow(rank_blocks, f"first_id {id_type}, ids array<{id_type}>, score double"))
    nearest = Window.partitionBy("first_id").orderBy("score", F.col("ids")[0])
    ranked = ranked.withColumn("_n", F.row_number().over(nearest)).filter(F.col("_n") <= neighbours + 1)
    answers = (queries.select("query_id", "first_id").join(ranked, "first_id")
               .select("query_id", F.explode("ids").alias("vec_id"), "score").filter("vec_id <> query_id"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (answers.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))
