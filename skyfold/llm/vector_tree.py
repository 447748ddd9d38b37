"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed under a leaf.
A query walks the tree best-bin-first: a priority queue holds the branches by
their distance, so leaves come up nearest first. How many leaves a query visits
is calibrated on sampled queries whose true neighbours are known: visits widen
until the wanted recall is reached. Queries far from all others need more visits
than those in a crowd, so each such group of queries has its own number.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfold.llm.common import read, written

#: The most vectors, and numbers in them, that the tree and its calibration are
#: fitted on.
SAMPLE_ROWS, SAMPLE_NUMBERS = 16_384, 4_194_304
#: Share of true neighbours that calibration asks for.
RECALL = 0.97
#: Rows of a leaf, and queries, that one search task holds at a time.
BLOCK_ROWS, BATCH_QUERIES = 16_384, 4096


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0)


class Tree:
    """Nested k-means clusters of ``vectors``, split down to ``leaf_rows``."""

    def __init__(self, vectors: np.ndarray, leaf_rows: int, branches: int = 8, rounds: int = 8):
        self.centres: list[np.ndarray] = []
        self.below: list[list[int]] = []  # a node's branches: other nodes, or -1 - leaf
        self.n_leaves = 0
        rng = np.random.default_rng(0)

        def split(rows: np.ndarray) -> int:
            start = np.unique(rows, axis=0)
            if len(rows) <= leaf_rows or len(start) < 2:
                self.n_leaves += 1
                return -self.n_leaves
            centres = start[rng.choice(len(start), min(branches, len(start)), replace=False)]
            for _ in range(rounds):
                nearest = _distances(rows, centres).argmin(1)
                centres = np.stack([rows[nearest == j].mean(0) if (nearest == j).any() else centres[j] for j in range(len(centres))])
            nearest = _distances(rows, centres).argmin(1)
            used = np.unique(nearest)
            if len(used) < 2:
                self.n_leaves += 1
                return -self.n_leaves
            node = len(self.centres)
            self.centres.append(centres[used])
            self.below.append([])
            self.below[node] = [split(rows[nearest == j]) for j in used]
            return node

        self.root = split(vectors)

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector, going to the nearest centre at each level."""
        at = np.full(len(vectors), self.root)
        while (inner := at >= 0).any():
            for node in np.unique(at[inner]):
                here = np.flatnonzero(at == node)
                at[here] = np.array(self.below[node])[_distances(vectors[here], self.centres[node]).argmin(1)]
        return -1 - at

    def visit(self, query: np.ndarray, n: int) -> Iterator[int]:
        """The first ``n`` leaves, best bin first."""
        queue = [(0.0, self.root)]
        while queue and n:
            _, node = heapq.heappop(queue)
            if node < 0:
                n -= 1
                yield -1 - node
            else:
                for distance, below in zip(_distances(query[None], self.centres[node])[0], self.below[node]):
                    heapq.heappush(queue, (float(distance), below))


def calibrated_visits(tree: Tree, sample: np.ndarray, k: int, recall: float, n_queries: int = 640, groups: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """The fewest leaves to visit that find ``recall`` of the ``k`` nearest vectors
    of the sample, by how far the last of these is: the least such distance of each
    group of queries, and the visits of that group."""
    queries = sample[:n_queries]
    if len(sample) <= k:
        return np.zeros(1), np.array([tree.n_leaves])
    leaves = tree.leaf_of(sample)
    places, reach = np.empty((len(queries), k), int), np.empty(len(queries))
    for i, query in enumerate(queries):
        distances = ((sample - query) ** 2).sum(1)
        distances[i] = np.inf
        near = np.argpartition(distances, k - 1)[:k]
        reach[i] = np.sqrt(distances[near].max())
        order = np.empty(tree.n_leaves, int)
        order[list(tree.visit(query, tree.n_leaves))] = np.arange(tree.n_leaves)
        places[i] = order[leaves[near]]
    parts = np.array_split(np.argsort(reach), min(groups, -(-len(queries) // 20)))
    return (np.array([reach[part[0]] for part in parts]),
            np.array([np.quantile(places[part], recall, method="higher") + 1 for part in parts], int))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _file(tree: Tree):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = tree.leaf_of(_matrix(batch.column("vector")))
                yield pa.record_batch([*batch.columns, pa.array(leaves, pa.int32())], [*batch.schema.names, "leaf"])
    return run


def _route(tree: Tree, visits: tuple[np.ndarray, np.ndarray], ids: np.ndarray, sample: np.ndarray, k: int):
    leaf_of = tree.leaf_of(sample) if len(sample) else np.zeros(0, int)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            leaves, reach = [], []
            for query, vector in zip(batch.column("id").to_numpy(), _matrix(batch.column("vector"))):
                distances = np.sqrt(((sample - vector) ** 2).sum(1))
                distances[ids == query] = np.inf
                if np.isfinite(distances).sum() < k:
                    leaves.append(list(range(tree.n_leaves)))
                    reach.append(np.inf)
                    continue
                # The nearest of the sample are among the candidates, so nothing
                # farther away can be in the result.
                near = np.argpartition(distances, k - 1)[:k]
                reach.append(distances[near].max())
                group = max(0, np.searchsorted(visits[0], reach[-1], "right") - 1)
                leaves.append(list({*tree.visit(vector, visits[1][group]), *leaf_of[near].tolist()}))
            yield pa.record_batch([*batch.columns, pa.array(reach, pa.float64()), pa.array(leaves, pa.list_(pa.int32()))],
                                  [*batch.schema.names, "reach", "leaves"])
    return run


def _search(k: int):
    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if rows.num_rows and queries.num_rows:
            ids, vectors = rows.column("id").to_numpy(), _matrix(rows.column("vector"))
            for query, vector, reach in zip(queries.column("id").to_numpy(), _matrix(queries.column("vector")), queries.column("reach").to_numpy()):
                distance = np.sqrt(((vectors - vector) ** 2).sum(1))
                near = np.flatnonzero((distance <= reach * (1 + 1e-9)) & (ids != query))
                if len(near) > k:
                    near = near[distance[near] <= np.partition(distance[near], k - 1)[k - 1]]
                best = near[np.lexsort((ids[near], distance[near]))][:k]
                found.append((np.full(len(best), query), ids[best], distance[best]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))
    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = RECALL,
                    sample_rows: int = SAMPLE_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """About the ``k`` nearest rows of ``vectors`` to each of ``queries`` (both
    ``vec_id`` long, ``embedding`` list of floats) by Euclidean distance.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact
    distance of the original vectors; ties go to the smaller id, and a row
    never finds its own id. Vectors that are null, empty, zero, hold null or
    non-finite components, or differ in length from most, take no part. No rows
    give no result.
    """
    def usable(df: DataFrame) -> DataFrame:
        value = F.col("embedding").cast("array<double>")
        return (df.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0))
                .where(F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
                .where(F.exists(value, lambda x: x != 0))
                .select(F.col("vec_id").cast("long").alias("id"), value.alias("vector")))

    rows = usable(vectors)
    size = rows.select(F.mode(F.size("vector"))).first()[0]
    rows, asked = (df.where(F.size("vector") == (size or 0)) for df in (rows, usable(queries)))
    drawn = rows.orderBy(F.xxhash64("id")).limit(min(sample_rows, SAMPLE_NUMBERS // (size or 1) + 1)).toArrow()
    ids, sample = drawn.column("id").to_numpy(), drawn.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, size or 1)
    tree = Tree(sample, leaf_rows=max(8, len(sample) // 256))
    visits = calibrated_visits(tree, sample, k, recall)

    filed = written(rows.mapInArrow(_file(tree), "id long, vector array<double>, leaf int"), "leaves")
    n_tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    routed = written(asked.repartition(n_tasks, "id").mapInArrow(_route(tree, visits, ids, sample, k), "id long, vector array<double>, reach double, leaves array<int>"), "visits")
    # A leaf of many rows is cut into parts, and its visitors into batches; every
    # batch meets every part. Leaves without visitors stay where they are.
    parts = (filed.groupBy("leaf").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("n_parts"))
             .join(routed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").agg(F.ceil(F.count("*") / BATCH_QUERIES).cast("int").alias("n_batches")), "leaf"))
    parts = F.broadcast(parts)  # a row for each leaf, of which the sample allows at most sample_rows
    share = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    blocks = filed.join(parts, "leaf").withColumn("part", share("n_parts")).withColumn("batch", each("n_batches"))
    visiting = (routed.select("id", "vector", "reach", F.explode("leaves").alias("leaf")).join(parts, "leaf")
                .withColumn("batch", share("n_batches")).withColumn("part", each("n_parts")))
    keys = ("leaf", "part", "batch")
    found = (blocks.select(*keys, "id", "vector").groupBy(*keys).cogroup(visiting.select(*keys, "id", "vector", "reach").groupBy(*keys))
             .applyInArrow(_search(k), "query_id long, vec_id long, score double"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all others."""
    vectors = read(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
