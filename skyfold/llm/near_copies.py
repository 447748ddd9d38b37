"""Near-copy join: documents whose word n-gram sets have a high Jaccard
similarity, found by T-occurrence search over inverted lists.

1. Every text becomes a set of shingle hashes. Equal sets share one node, so
   thousands of exact copies weigh as one.
2. All shingles are counted in a table of fixed size. It ranks them from rare to
   common; a set's keys are its rarest shingles, as many as it takes for two
   similar sets to have one in common. Any ranking finds the same pairs, so the
   counts may be rough, but rare keys are seldom shared by chance.
3. The sets that hold a key and are alike enough in size meet at the smallest of
   them. Near copies share most keys and so meet in few places.
4. There, an inverted index answers for each set which earlier sets reach the
   needed overlap (DivideSkip: the short lists are merged by a heap, the long ones
   probed by binary search). Only links that join two parts are returned, never
   all pairs.
5. The links' connected components are the groups.

Meetings larger than a task should hold are cut into parts, and every pair of
parts is searched on its own, so all links are found at any size.
"""

from __future__ import annotations

import heapq
import math
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfold.llm.common import read, written
from skyfold.llm.components import connected_components
from skyfold.llm.shingles import mix, shingle_sets

#: Places of the table that counts shingles, and slices that it is summed in, as
#: powers of two.
TABLE_BITS, SLICE_BITS = 22, 4
#: Shingles that one search task holds, about.
BLOCK_SHINGLES = 100_000


def keys(shingles: np.ndarray, percent: int, ranks: np.ndarray) -> np.ndarray:
    """The rarest of a set's shingles, of which two similar sets share at least
    one: a set may lack all the others of its keys, but not one more. ``ranks``
    says how common the shingles of each place in the table are."""
    if not len(shingles):
        return np.zeros(0, np.int64)
    bits = np.uint64(64 - (len(ranks) - 1).bit_length())
    ranked = ranks[(shingles >> bits).astype(np.int64)].astype(np.uint64) << np.uint64(56) | shingles & np.uint64(2**56 - 1)
    n = len(shingles) - -(-percent * len(shingles) // 100) + 1
    return np.partition(ranked, n - 1)[:n].view(np.int64)


def overlapping(sets: list[np.ndarray], percent: int, parts: np.ndarray | None = None) -> Iterator[tuple[int, int]]:
    """Links (positions in ``sets``) that join similar sets into groups.

    With ``parts``, only links between different parts are looked for.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    index: dict[int, list[int]] = {}
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for place, i in enumerate(order):
        shingles, size = sets[i].tolist(), len(sets[i])
        least = -(-percent * size // 100)  # shingles that any partner of this size or less shares
        lists = [found for h in shingles if (found := index.get(h))]
        if size and len(lists) >= least:
            lists.sort(key=len)
            skip = min(least - 1, int(least / (0.01 * math.log2(len(lists[-1]) + 1) + 1)))
            short, long = lists[:len(lists) - skip], lists[len(lists) - skip:]
            for other, hits in groupby(heapq.merge(*short)):
                count = sum(1 for _ in hits)
                j = order[other]
                if count < least - skip or find(i) == find(j) or parts is not None and parts[i] == parts[j]:
                    continue
                need = -(-percent * (size + len(sets[j])) // (100 + percent))
                for k, entries in enumerate(long):
                    if count >= need or count + len(long) - k < need:
                        break
                    at = bisect_left(entries, other)
                    count += at < len(entries) and entries[at] == other
                if count >= need:
                    root[find(i)] = find(j)
                    yield i, j
        for h in shingles:
            index.setdefault(h, []).append(place)


def _count(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << TABLE_BITS, np.uint32)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                found = np.concatenate([np.zeros(0, np.uint64), *shingle_sets(batch.column(0).slice(first, 500), words)])
                np.add.at(table, (found >> np.uint64(64 - TABLE_BITS)).astype(np.int64), np.uint32(1))
        if table.any():
            slices = table.reshape(1 << SLICE_BITS, -1)
            yield pa.record_batch([pa.array(range(len(slices)), pa.int32()), pa.array([zlib.compress(x.tobytes(), 1) for x in slices], pa.binary())],
                                  ["slice", "counts"])
    return run


def _sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the tasks' counts and put them on a scale of eight steps a doubling."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for at, counts in zip(batch.column("slice").to_pylist(), batch.column("counts")):
            more = np.frombuffer(zlib.decompress(counts.as_buffer()), np.uint32).astype(np.float64)
            total[at] = total.get(at, 0) + more
    ranks = [np.minimum(8 * np.log2(counts + 1), 255).astype(np.uint8).tobytes() for counts in total.values()]
    yield pa.record_batch([pa.array(total.keys(), pa.int32()), pa.array(ranks, pa.binary())], ["slice", "ranks"])


def shingle_ranks(docs: DataFrame, words: int) -> np.ndarray:
    """How common the shingles of all documents are, by their first bits."""
    counts = docs.select("text").mapInArrow(_count(words), "slice int, counts binary").repartition(1 << SLICE_BITS, "slice")
    rows = sorted(counts.mapInArrow(_sum, "slice int, ranks binary").collect())  # 4 MB at any size
    return np.frombuffer(b"".join(bytes(r.ranks) for r in rows) or bytes(1 << TABLE_BITS), np.uint8)


def node_of(shingles: np.ndarray) -> int:
    """One number for a set."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def _describe(words: int, percent: int, ranks: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # equal sets of one task need their keys once
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                sizes, nodes, found_keys = [], [], []
                for found in shingle_sets(part.column(1), words):
                    node = node_of(found)
                    sizes.append(len(found))
                    nodes.append(node if len(found) else None)
                    found_keys.append([] if node in seen else keys(found, percent, ranks))
                    seen.add(node)
                yield pa.record_batch([part.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                                       pa.array(found_keys, pa.list_(pa.int64()))], ["doc", "n_shingles", "node", "keys"])
    return run


def _search(words: int, percent: int):
    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        nodes = block.column("node").to_pylist()
        sets = [s for chunk in block.column("text").chunks for s in shingle_sets(chunk, words)]
        sets = [s if node_of(s) == node else s[:0] for s, node in zip(sets, nodes)]  # one id may have several texts
        across = block.column("across")[0].as_py()
        parts = block.column("part").to_numpy() if across else None
        least = {}  # of each node's part: its smallest node, so that most blocks need no further round
        for i, j in overlapping(sets, percent, parts):
            one, other = (least.get(nodes[k], [nodes[k]]) for k in (i, j))
            joined = one + other if len(one) > len(other) else other + one
            least.update(dict.fromkeys(joined, joined))
        ends = [(node, min(part)) for part in {id(p): p for p in least.values()}.values() for node in part]
        return pa.table({"a": pa.array([a for a, _ in ends], pa.int64()), "b": pa.array([b for _, b in ends], pa.int64())})
    return run


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Group the documents (``doc_id`` long, ``text``) whose sets of
    ``words``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns per document ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest id reachable by links. A text of fewer words is one shingle; null
    texts and texts without words have no shingle and stand alone. Repeated
    rows link like any equal texts, and rows of one id may differ in text. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc"), "text")
    sets = written(docs.mapInArrow(_describe(words, percent, shingle_ranks(docs, words)), "doc long, n_shingles long, node long, keys array<long>"), "sets")

    # A key's holders by size; where the next is too large for the one before, nobody
    # before is similar to anybody after.
    holders = Window.partitionBy("key").orderBy("n", "node")
    apart = F.coalesce(100 * F.lag("n").over(holders) < percent * F.col("n"), F.lit(False))
    alike = Window.partitionBy("key", "run")
    met = (sets.select("node", F.col("n_shingles").alias("n"), F.explode("keys").alias("key"))
           .withColumn("last", F.lag("node").over(holders)).withColumn("apart", apart.cast("int"))
           .where("last is null or last <> node").withColumn("run", F.sum("apart").over(holders))
           .withColumn("place", F.min("node").over(alike)).withColumn("other", F.max("node").over(alike)).where("place <> other"))
    members = written(met.select("place", "node", "n").distinct(), "members")

    total = members.agg(F.sum("n")).first()[0] or 0
    sizes = (members.groupBy("place").agg(F.sum("n").alias("size"))
             .withColumn("n_parts", F.ceil(F.col("size") / block_shingles).cast("int")))
    shared = F.pmod(F.xxhash64("place"), F.lit(total // block_shingles + 1))
    part = F.pmod(F.xxhash64("node", F.lit(1)), F.col("n_parts")).cast("int")
    one = sets.where("node is not null").groupBy("node").agg(F.min("doc").alias("doc"))
    cells = (members.join(sizes, "place").withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)))
             .select("node", "part", (F.col("other") != F.col("part")).alias("across"),
                     F.when(F.col("n_parts") == 1, F.struct(F.lit(None).cast("long").alias("c"), F.lit(0).alias("i"), shared.alias("j")))
                     .otherwise(F.struct(F.col("place").alias("c"), F.least("part", "other").alias("i"),
                                         F.greatest("part", "other").cast("long").alias("j"))).alias("cell"))
             .distinct().join(one, "node"))
    # The hint keeps one plan at every size: ids in shared blocks grow with the documents.
    links = (cells.hint("merge").join(docs, "doc").select("cell", "node", "part", "across", "text")
             .groupBy("cell").applyInArrow(_search(words, percent), "a long, b long"))

    groups = connected_components(links)
    labelled = (sets.join(groups, "node", "left")
                .select("doc", "n_shingles", F.coalesce("component", "node").alias("label")))
    labelled = written(labelled, "labelled")
    least = labelled.where("label is not null").groupBy("label").agg(F.min("doc").alias("component_id"))
    spread = F.coalesce("label", F.xxhash64("doc"))  # texts without a set match nothing, in no single task
    return (labelled.withColumn("key", spread).join(least.withColumnRenamed("label", "key"), "key", "left")
            .select(F.col("doc").alias("doc_id"), "n_shingles",
                    F.when(F.col("label").isNull(), F.col("doc")).otherwise(F.col("component_id")).alias("component_id")))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles."""
    return near_copies(read(spark, tables_dir, "documents"), words=3, percent=90)
