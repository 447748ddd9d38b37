"""Exact top-k search by inner product over a bit-sliced index.

Vectors become integers. The index stores blocks of rows; inside a block, every
attribute's leading bits are kept as bitmaps (slices) over the rows. A query
adds the slices, weighted by its own leading bits, with bitmap arithmetic, reads
the k-th best sum off the slices from the most significant one down, and keeps
the rows that the rounding could still lift to that place. Only these boundary
rows are scored exactly, so results equal those of a full scan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfold.llm.common import read, written

#: Rows of an index block, and queries that meet a block at a time.
BLOCK_ROWS, BATCH_QUERIES = 16_384, 256
#: Leading bits kept of attributes and of query weights.
BITS = 6
#: Integer components and scores beyond these count as them.
LARGEST, LIMIT = 2**62, 2**63 - 1

_ALL = np.uint64(2**64 - 1)


def _add(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sum numbers held as slices: arrays (..., bits, words), lowest bit first."""
    bits = max(a.shape[-2], b.shape[-2])
    out = np.empty((*a.shape[:-2], bits + 1, a.shape[-1]), np.uint64)
    carry = np.zeros_like(out[..., 0, :])
    for j in range(bits):
        x = a[..., j, :] if j < a.shape[-2] else np.uint64(0)
        y = b[..., j, :] if j < b.shape[-2] else np.uint64(0)
        half = x ^ y
        out[..., j, :] = half ^ carry
        carry = (x & y) | (half & carry)
    out[..., bits, :] = carry
    return out


def _sum(numbers: np.ndarray) -> np.ndarray:
    """Sum many numbers pair by pair."""
    while len(numbers) > 1:
        odd = numbers[len(numbers) & ~1:]
        numbers = _add(numbers[0:len(numbers) & ~1:2], numbers[1::2])
        if len(odd):
            numbers = np.concatenate([numbers, np.pad(odd, ((0, 0), (0, 1), (0, 0)))])
    return numbers[0]


def _count(bitmap: np.ndarray) -> int:
    return int(np.bitwise_count(bitmap).sum())


def _kth(slices: np.ndarray, rows: np.ndarray, k: int) -> int:
    """The k-th largest of the numbers in ``slices`` among ``rows``."""
    above, level, value = np.zeros_like(rows), rows, 0
    for j in range(len(slices) - 1, -1, -1):
        ones = level & slices[j]
        if _count(above | ones) >= k:
            level, value = ones, value | 1 << j
        else:
            above, level = above | ones, level & ~slices[j]
    return value


def _at_least(slices: np.ndarray, rows: np.ndarray, value: int) -> np.ndarray:
    """Bitmap of ``rows`` whose number is ``value`` or more."""
    if value <= 0:
        return rows
    above, level = np.zeros_like(rows), rows
    for j in range(len(slices) - 1, -1, -1):
        if value >> j & 1:
            level = level & slices[j]
        else:
            above, level = above | (level & slices[j]), level & ~slices[j]
    return above | level


class Block:
    """Rows of one index block with the slices of their attributes."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        self.largest = np.abs(values).max(0)
        if self.largest.max() > 2**60:  # too large to slice; see ``top``
            return
        self.low = values.min(0)
        spread = int((values - self.low).max())
        self.shift = max(0, spread.bit_length() - BITS)
        lead = ((values - self.low) >> self.shift).astype(np.uint8)
        packed = [np.packbits((lead >> j & 1).T, axis=1, bitorder="little") for j in range(BITS)]
        words = -(-len(ids) // 64) * 8
        padded = np.stack([np.pad(p, ((0, 0), (0, words - p.shape[1]))) for p in packed], 1)
        self.slices = np.ascontiguousarray(padded).view(np.uint64)
        rows = np.pad(np.packbits(np.ones(len(ids), bool), bitorder="little"), (0, words - -(-len(ids) // 8)))
        self.rows = rows.view(np.uint64)

    def top(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of at least the ``k`` best rows (all if fewer)."""
        at = np.arange(len(self.ids))
        if len(query) * int(self.largest.max()) * int(np.abs(query).max()) > 2**60:  # more than 64 bits can add up safely
            return at, np.clip(self.values.astype(object) @ query.astype(object), -LIMIT, LIMIT).astype(np.int64)
        if len(at) > k and query.any():
            shift = max(0, int(np.abs(query).max()).bit_length() - BITS)
            weight = np.abs(query) >> shift
            # A negative weight counts the complement, which keeps sums positive.
            slices = np.where((query < 0)[:, None, None], self.slices ^ _ALL, self.slices)
            total = np.zeros((1, len(self.rows)), np.uint64)
            for bit in range(BITS - 1, -1, -1):
                total = np.concatenate([np.zeros((1, total.shape[1]), np.uint64), total])
                if (chosen := weight >> bit & 1 == 1).any():
                    total = _add(total, _sum(slices[chosen]))
            # What rounding the attributes and the weights can hide, on either side of the middle.
            left = np.abs(query) - (weight << shift)
            error = int((weight << shift).sum()) * ((1 << self.shift) - 1) + 2 * int((left * self.largest).sum())
            kth = _kth(total, self.rows, k) - -(-error // (1 << self.shift + shift))
            near = _at_least(total, self.rows, kth)
            at = np.flatnonzero(np.unpackbits(near.view(np.uint8), bitorder="little"))
        return at, self.values[at] @ query


def _build(block: pa.Table) -> pa.Table:
    values = block.column("vector").combine_chunks()
    return pa.table({
        "size": block.column("size").slice(0, 1), "block": block.column("block").slice(0, 1),
        "ids": pa.array([block.column("id").to_numpy().astype(np.int64).tobytes()], pa.binary()),
        "vectors": pa.array([values.flatten().to_numpy().astype(np.int64).tobytes()], pa.binary())})


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, block = None, None  # the rows of one block come together
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch.column(name)[row] for name in batch.schema.names}
                key = one["size"].as_py(), one["block"].as_py()
                if key != last:
                    ids = np.frombuffer(one["ids"].as_buffer(), np.int64).copy()
                    last, block = key, Block(ids, np.frombuffer(one["vectors"].as_buffer(), np.int64).reshape(-1, key[0]).copy())
                found = []
                for query in one["queries"].as_py():
                    at, scores = block.top(np.array(query["vector"], np.int64), k + 1)
                    keep = block.ids[at] != query["id"]
                    at, scores = at[keep], scores[keep]
                    best = np.lexsort((block.ids[at], -scores))[:k]
                    found.append((np.full(len(best), query["id"]), block.ids[at][best], scores[best]))
                if found:
                    yield pa.record_batch([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*found)],
                                          ["query_id", "vec_id", "score"])
    return run


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024,
                 block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest integer inner product for
    each of ``queries`` (both ``vec_id`` long, ``embedding`` list of floats).

    Components count as ``floor(scale * x)``. Returns ``query_id``, ``rank``
    from 1, ``vec_id``, ``score``; ties go to the smaller id, and a row never
    finds its own id. Vectors that are null, empty, or hold null or non-finite
    components take no part; queries meet vectors of their own length. Numbers too
    large for 64 bits count as the largest that fit. No rows give no result.
    """
    def integers(df: DataFrame) -> DataFrame:
        value = F.col("embedding").cast("array<double>")
        return (df.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0))
                .where(F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
                .select(F.col("vec_id").cast("long").alias("id"), F.size("embedding").alias("size"),
                        F.transform(value, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x * scale)))).alias("vector")))

    rows = integers(vectors)
    n_blocks, n_batches = (-(-df.count() // n) or 1 for df, n in ((vectors, block_rows), (queries, BATCH_QUERIES)))
    index = written(rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks))).groupBy("size", "block")
                    .applyInArrow(_build, "size int, block long, ids binary, vectors binary"), "index")
    batches = (integers(queries).withColumn("batch", F.pmod(F.xxhash64("id"), F.lit(n_batches)))
               .groupBy("size", "batch").agg(F.collect_list(F.struct("id", "vector")).alias("queries")))
    # Every batch of queries meets every block once; both are of bounded size. The
    # queries, which are fewer, are copied to the blocks, so work spreads with the index.
    tasks = max(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), vectors.sparkSession.sparkContext.defaultParallelism)
    asked = batches.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))))
    pairs = asked.join(index.repartition(tasks, "size", "block").hint("merge"), ["size", "block"])
    found = (pairs.select("size", "block", "ids", "vectors", "queries")
             .mapInArrow(_search(k), "query_id long, vec_id long, score long"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_embedding_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = read(spark, tables_dir, "embeddings")
    return top_products(vectors, vectors.where("vec_id % 100 = 0"))
