"""Approximate nearest neighbours by inner product with an inverted multi-index.

Every vector is cut in two halves, and each half is quantised by a codebook of
its own. A pair of centroids is a cell of the index; K centroids a half make
K*K cells. A query walks through the cells by the summed distance of its halves
to the two centroids, nearest first, with a heap that only ever holds the
frontier of the pairs. It stops once the visited cells hold enough rows, and
those rows are reranked by their exact inner product.

How many rows are enough is measured: a few queries are answered exactly, and
the walk becomes as deep as most of their true neighbours need. Clustered
vectors need few rows, vectors without structure many.

The index is dealt to blocks of bounded size. Cells with many rows are split
over several blocks, and a query is sent only to blocks with a visited cell.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .corpus import parts, stored
from .vectors import finite_vectors, matrix

NEIGHBOURS = 20
#: Centroids of each half.
CENTROIDS = 64
#: The codebooks are trained on about this many vectors, chosen by a hash of their id.
SAMPLE = 20_000
#: Queries that are answered exactly to find out how deep the walk must go.
TRIALS = 200
#: Share of their true neighbours that the walk must reach.
RECALL = 0.97
#: Rows of a block of the index, at least and at most.
BLOCK_ROWS = (4_096, 65_536)
#: Scores held at once while a block is searched.
SCORES = 2_000_000
#: Products of equal vectors may differ by this much, relative to the vectors' lengths, before reranking.
SLACK = 1e-12

FOUND = "array<struct<distance:double,vec_id:bigint>>"


def train(points: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """At most ``k`` centroids of ``points`` by k-means."""
    random = np.random.default_rng(0)
    distinct = np.unique(points, axis=0)
    centroids = distinct[random.permutation(len(distinct))[:k]]
    for _ in range(rounds):
        nearest = quantise(points, centroids)
        counts = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        filled = counts > 0
        centroids[filled] = sums[filled] / counts[filled, None]
        centroids[~filled] = points[random.integers(len(points), size=(~filled).sum())]
    return centroids


def quantise(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Number of the nearest centroid of each point."""
    return (np.einsum("ij,ij->i", centroids, centroids) / 2 - points @ centroids.T).argmin(axis=1)


@dataclass
class Index:
    """Codebooks of both halves, and how many rows lie in each cell and where the cells begin in index order."""

    halves: tuple[np.ndarray, np.ndarray]
    counts: np.ndarray | None = None
    rows: int = 0

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        cut = self.halves[0].shape[1]
        one, two = quantise(vectors[:, :cut], self.halves[0]), quantise(vectors[:, cut:], self.halves[1])
        return one * len(self.halves[1]) + two

    def distances(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of each query's halves to the centroids: the negative inner products."""
        cut = self.halves[0].shape[1]
        return -queries[:, :cut] @ self.halves[0].T, -queries[:, cut:] @ self.halves[1].T

    def blocks(self, cells: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Block of the ``at``-th row of each cell."""
        return (np.cumsum(self.counts)[cells] - self.counts[cells] + at) // self.rows


def walk(one: np.ndarray, two: np.ndarray, counts: np.ndarray, depth: int) -> tuple[list[int], float]:
    """Cells with rows by summed distance until they hold ``depth`` rows, and the last one's distance."""
    first, second = np.argsort(one, kind="stable").tolist(), np.argsort(two, kind="stable").tolist()
    one, two, width = one[first].tolist(), two[second].tolist(), len(second)
    frontier = [(one[0] + two[0], 0, 0)]
    visited, rows, distance = [], 0, -np.inf
    while frontier and rows < depth:
        distance, a, b = heapq.heappop(frontier)
        cell = first[a] * width + second[b]
        if counts[cell]:
            visited.append(cell)
            rows += counts[cell]
        if b + 1 < width:
            heapq.heappush(frontier, (one[a] + two[b + 1], a, b + 1))
        if b == 0 and a + 1 < len(first):
            heapq.heappush(frontier, (one[a + 1] + two[0], a + 1, 0))
    return visited, distance


def _assign(index: Index, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            cells = index.cells(matrix(batch.column(1)).astype(float))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.int32())], ["vec_id", "embedding", "cell"])


def nearest(query: np.ndarray, rough: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` nearest rows by exact inner product, ties to the smaller id: their distances and places.

    ``rough`` has products from a matrix multiplication, whose last digits depend
    on a row's place; infinite ones are not searched. Close calls are decided anew.
    """
    seen = np.flatnonzero(rough < np.inf)
    if len(seen) > k:
        edge = np.partition(rough[seen], k - 1)[k - 1]
        seen = seen[rough[seen] <= edge + SLACK * (1 + abs(edge))]
    exact = -(vectors[seen] * query).sum(axis=1)
    best = np.lexsort((ids[seen], exact))[:k]
    return exact[best], seen[best]


def _answer(trials: np.ndarray, trial_ids: np.ndarray, k: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact neighbours of a few queries among the rows of each batch, with their cells."""
    for batch in batches:
        if not len(batch):
            continue
        ids, vectors, cells = batch.column(0).to_numpy(), matrix(batch.column(1)).astype(float), batch.column(2).to_numpy()
        rough = -trials @ vectors.T
        rough[trial_ids[:, None] == ids] = np.inf
        found = [nearest(q, r, vectors, ids, k) for q, r in zip(trials, rough)]
        columns = [
            pa.array(np.repeat(np.arange(len(trials)), [len(f[0]) for f in found]), pa.int32()),
            pa.array(np.concatenate([f[0] for f in found])),
            pa.array(cells[np.concatenate([f[1] for f in found]).astype(int)]),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["trial", "distance", "cell"])


def walk_depth(rows: DataFrame, queries: DataFrame, index: Index, k: int) -> int:
    """Rows that the visited cells must hold to reach ``RECALL`` of the true neighbours of about ``TRIALS`` queries."""
    trials = chosen(queries, TRIALS, queries.count())
    if not len(trials):
        return 0
    ids = np.array([r[0] for r in trials])
    vectors = np.array([r[1] for r in trials], float)
    near = rows.mapInArrow(partial(_answer, vectors, ids, k), "trial int, distance double, cell int")
    rank = F.row_number().over(Window.partitionBy("trial").orderBy("distance", "cell"))
    near = near.withColumn("rank", rank).filter(F.col("rank") <= k).select("trial", "cell").collect()
    one, two = index.distances(vectors)
    needed = []
    for trial, cell in near:
        distance = (one[trial][:, None] + two[trial]).ravel()
        needed.append(index.counts[distance <= distance[cell]].sum())
    return int(np.quantile(needed, RECALL, method="higher")) if needed else 0


def chosen(rows: DataFrame, size: int, n: int) -> list:
    """About ``size`` of ``n`` rows by a hash of their id, (vec_id, embedding)."""
    share = int(min(1.0, size / max(n, 1)) * 1_000_000)
    return rows.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < share).select("vec_id", "embedding").limit(2 * size).collect()


def _entries(index: Index, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of the index with their block. The rows of a cell take turns at its places."""
    turn = np.random.default_rng(0).integers(1 << 40, size=len(index.counts))
    for batch in batches:
        if not len(batch):
            continue
        cells = batch.column(2).to_numpy()
        order = np.argsort(cells, kind="stable")
        size = np.bincount(cells, minlength=len(index.counts))
        place = np.empty(len(cells), np.int64)
        place[order] = np.arange(len(cells)) - np.repeat(np.cumsum(size) - size, size)
        # A stride that is no divisor of the cell spreads each batch over all of the cell's blocks.
        at = (turn[cells] + place * 7919) % index.counts[cells]
        blocks = pa.array(index.blocks(cells, at), pa.int32())
        none = pa.nulls(len(cells), pa.float64())
        yield pa.RecordBatch.from_arrays([blocks, none, *batch.columns], ["block", "reach", "vec_id", "embedding", "cell"])


def _probes(index: Index, depth: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each query once for every block that holds a cell of its walk, with the distance the walk has reached."""
    counts = index.counts.tolist()
    every = np.arange(len(counts))
    first, last = index.blocks(every, np.zeros(len(counts), int)), index.blocks(every, np.maximum(index.counts - 1, 0))
    for batch in batches:
        if not len(batch):
            continue
        one, two = index.distances(matrix(batch.column(1)).astype(float))
        blocks, reach = [], []
        for a, b in zip(one, two):
            cells, distance = walk(a, b, counts, depth)
            hit = np.zeros(last.max() + 2, int)
            np.add.at(hit, first[cells], 1)
            np.add.at(hit, last[cells] + 1, -1)
            blocks.append(np.flatnonzero(np.cumsum(hit)))
            reach.append(distance + SLACK * (1 + abs(distance)))
        at = np.repeat(np.arange(len(batch)), [len(b) for b in blocks])
        # In slices, since a query's vector goes to each of its blocks.
        blocks, reach = np.concatenate(blocks), np.array(reach)
        for k in range(0, len(at), 10_000):
            some = at[k : k + 10_000]
            rows = batch.take(pa.array(some))
            columns = [pa.array(blocks[k : k + 10_000], pa.int32()), pa.array(reach[some]), *rows.columns]
            yield pa.RecordBatch.from_arrays(columns, ["block", "reach", "vec_id", "embedding", "cell"])


def _search(index: Index, k: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nearest rows of one block for each query sent to it. The block's rows come first, then its queries."""
    block, held, table = None, [], None
    for batch in batches:
        column = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(column)) + 1).tolist(), len(column)]
        for begin, end in zip(cuts, cuts[1:]):
            if begin == end:
                continue
            if column[begin] != block:
                block, held, table = column[begin], [], None
            rows = batch.slice(begin, end - begin)
            entries = rows.column(1).null_count
            if entries:
                held.append(rows.slice(0, entries))
            if entries == len(rows):
                continue
            if table is None:
                cells = np.concatenate([h.column(4).to_numpy() for h in held]) if held else np.empty(0, int)
                if not len(cells):
                    continue
                order = np.argsort(cells, kind="stable")
                ids = np.concatenate([h.column(2).to_numpy() for h in held])[order]
                vectors = np.concatenate([matrix(h.column(3)) for h in held])[order].astype(float)
                present, starts = np.unique(cells[order], return_index=True)
                table, held = (ids, vectors, present, [*starts.tolist(), len(ids)]), []
            step = max(1, SCORES // len(table[0]))
            for at in range(entries, len(rows), step):
                yield _nearest_in_block(index, k, table, rows.slice(at, step))


def _nearest_in_block(index: Index, k: int, table: tuple, rows: pa.RecordBatch) -> pa.RecordBatch:
    ids, vectors, present, starts = table
    reach, own, queries = rows.column(1).to_numpy(), rows.column(2).to_numpy(), matrix(rows.column(3)).astype(float)
    one, two = index.distances(queries)
    width = len(index.halves[1])
    visited = one[:, present // width] + two[:, present % width] <= reach[:, None]
    rough = np.full((len(queries), len(ids)), np.inf)
    for c, (a, b) in enumerate(zip(starts, starts[1:])):
        some = np.flatnonzero(visited[:, c])
        if len(some):
            rough[some, a:b] = -queries[some] @ vectors[a:b].T
    rough[own[:, None] == ids] = np.inf
    found = [nearest(q, r, vectors, ids, k) for q, r in zip(queries, rough)]
    ends = np.concatenate([[0], np.cumsum([len(f[0]) for f in found])])
    pairs = pa.StructArray.from_arrays(
        [pa.array(np.concatenate([f[0] for f in found])), pa.array(ids[np.concatenate([f[1] for f in found]).astype(int)])],
        ["distance", "vec_id"],
    )
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)
    return pa.RecordBatch.from_arrays([rows.column(2), lists], ["query_id", "found"])


def nearest_neighbours(embeddings: DataFrame, is_query, k: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest other rows of each query row, nearest first.

    ``is_query`` is a condition on the rows of (vec_id, embedding). The score is
    the exact inner product; ties go to the smaller id. Rows without an id and
    vectors that are null, zero or hold a null or non-finite entry take no part.
    Ids are expected to be unique: rows with the query's own id are never its
    neighbours, and the queries of a repeated id are answered together. Without
    queries or other rows there is no result. Other columns are ignored.
    """
    spark = embeddings.sparkSession
    usable = finite_vectors(embeddings).filter(F.col("vec_id").isNotNull() & F.exists("embedding", lambda c: c != 0))
    usable = stored(usable, "vectors")
    n = usable.count()
    if n < 2:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = np.array([r[1] for r in chosen(usable, SAMPLE, n)] or [usable.first()[1]], float)
    cut = sample.shape[1] // 2
    index = Index((train(sample[:, :cut], CENTROIDS), train(sample[:, cut:], CENTROIDS)))
    rows = stored(usable.mapInArrow(partial(_assign, index), "vec_id long, embedding array<float>, cell int"), "multi_index")
    index.counts = np.zeros(len(index.halves[0]) * len(index.halves[1]), np.int64)
    for cell, count in rows.groupBy("cell").count().collect():
        index.counts[cell] = count
    least, most = BLOCK_ROWS
    blocks = max(-(-n // most), min(parts(spark), -(-n // least)))
    index.rows = -(-n // blocks)

    queries = rows.filter(is_query)
    depth = walk_depth(rows, queries, index, k)
    dealt = "block int, reach double, vec_id long, embedding array<float>, cell int"
    # Rows of the index have no reach, so they come before the queries of their block.
    both = rows.mapInArrow(partial(_entries, index), dealt).unionAll(queries.mapInArrow(partial(_probes, index, depth), dealt))
    both = both.repartitionById(blocks, F.col("block")).sortWithinPartitions("block", F.col("reach").asc_nulls_first())
    found = both.mapInArrow(partial(_search, index, k), f"query_id long, found {FOUND}")
    best = F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, k)
    ranked = found.groupBy("query_id").agg(best.alias("found")).select("query_id", F.posexplode("found").alias("rank", "f"))
    return ranked.select("query_id", (F.col("rank") + 1).alias("rank"), "f.vec_id", (F.lit(0.0) - F.col("f.distance")).alias("score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of every embedding whose id is divisible by 20."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
