"""Merkle manifest of a dataset, kept as an append-only log of tree nodes.

Rows are the leaves of one tree per source, and the roots of these trees are the
leaves of a last one. Every three neighbours make a node above them (a level's
last run may be shorter) until one is left.

1. Leaves are sorted by range over all tasks and numbered within their tree.
2. Aligned builders each take ``BRANCH ** LEVELS`` neighbours and append nodes
   as they are completed: children first, then the node above them. Where a node
   stands in its tree's log follows from subtree sizes alone, so builders write
   their stretches of the log without knowing each other.
3. A proof reads a row's siblings from the log, each at its computed place.

Taller trees repeat step 2 over the builders' top nodes. No task ever holds more
than one builder's nodes, however many rows a source has.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfold.llm.common import written

#: Children of a node, and levels that one builder completes.
BRANCH, LEVELS = 3, 7

_LOG = "tree string, leaves long, block long, first long, nodes array<string>, top string"


def height(leaves: int) -> int:
    """Levels above the leaves."""
    level = 0
    while BRANCH**level < leaves:
        level += 1
    return level


def position(level: int, index: int, leaves: int) -> int:
    """Place in the log of node ``index`` of ``level`` in a tree of ``leaves``:
    all nodes completed before its first leaf, then those below itself."""
    start = index * BRANCH**level
    own = min(leaves - start, BRANCH**level)
    place = sum(-(-own // BRANCH**j) for j in range(level + 1)) - 1
    while start:
        place, start = place + start, start // BRANCH
    return place


def siblings(level: int, index: int, leaves: int) -> range:
    """The run of nodes, ``index`` among them, that share one node above."""
    first = index - index % BRANCH
    return range(first, min(first + BRANCH, -(-leaves // BRANCH**level)))


def grow(digests: list[str], first: int, level: int, leaves: int, levels: int = LEVELS) -> Iterator[tuple[int, int, str]]:
    """Nodes (level, index, digest) in the order of completion, from neighbours
    of one ``level`` that start at index ``first``, up to ``levels`` above."""
    top = min(level + levels, height(leaves))
    waiting: list[list[str]] = [[] for _ in range(top + 1)]
    for index, digest in enumerate(digests, first):
        at = level
        yield at, index, digest
        while at < top:
            waiting[at].append(digest)
            if index + 1 < siblings(at, index, leaves).stop:
                break
            digest, waiting[at] = sha256("".join(waiting[at]).encode()).hexdigest(), []
            at, index = at + 1, index // BRANCH
            yield at, index, digest


def _build(level: int, levels: int):
    def run(key: tuple, block: pa.Table) -> pa.Table:
        block = block.sort_by("index")
        tree, number = (k.as_py() for k in key)
        leaves, runs, digest = block.column("leaves")[0].as_py(), [], None
        appending = False
        for at, index, digest in grow(block.column("digest").to_pylist(), number * BRANCH**levels, level, leaves, levels):
            if at == level > 0:  # the builder below has written it
                appending = False
                continue
            if not appending:
                runs.append((position(at, index, leaves), []))
            runs[-1][1].append(digest)
            appending = True
        n = len(runs)
        return pa.table([pa.array([tree] * n, pa.string()), pa.array([leaves] * n, pa.int64()), pa.array([number] * n, pa.int64()),
                         pa.array([first for first, _ in runs], pa.int64()), pa.array([nodes for _, nodes in runs], pa.list_(pa.string())),
                         pa.array([None] * (n - 1) + [digest], pa.string())], ["tree", "leaves", "block", "first", "nodes", "top"])
    return run


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``index``, a row's place in its ``tree`` by ``order`` (nulls first),
    and ``leaves``, the tree's rows. ``order`` may tie only for equal rows."""
    keys = ["tree", *order, "row"]  # the last one lets many equal rows spread over tasks
    placed = written(rows.withColumn("row", F.monotonically_increasing_id())
                     .repartitionByRange(*keys).sortWithinPartitions(*keys).drop("row")
                     .withColumn("at", F.monotonically_increasing_id()), "sorted_leaves")
    placed = placed.withColumn("part", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    parts = (placed.groupBy("tree", "part").agg(F.min("at").alias("start"), F.count("*").alias("n"))
             .withColumn("before", F.sum("n").over(tree.orderBy("part")) - F.col("n"))
             .withColumn("leaves", F.sum("n").over(tree)).drop("n"))
    return (placed.join(parts, ["tree", "part"])
            .withColumn("index", F.col("at") - F.col("start") + F.col("before")).drop("at", "part", "start", "before"))


def node_log(leaves: DataFrame, levels: int = LEVELS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Append the nodes above ``leaves`` (``tree``, ``leaves``, ``index``, ``digest``).

    Returns the log written by the lowest builders, that of all others, and the
    roots (``tree``, ``digest``). A log row holds ``nodes`` that stand in a row
    from place ``first`` on; together they are each tree's nodes without a gap.
    """
    level, logs, roots = 0, [], None
    pending = leaves.select("tree", "leaves", "index", "digest")
    while not logs or not pending.isEmpty():
        block = F.floor(F.col("index") / BRANCH**levels).alias("block")
        log = written(pending.groupBy("tree", block).applyInArrow(_build(level, levels), _LOG), "node_log")
        level += levels
        logs.append(log)
        tops = log.where("top is not null")
        done = tops.where(F.col("leaves") <= BRANCH**level).select("tree", "top")
        roots = done if roots is None else roots.unionAll(done)
        pending = tops.where(F.col("leaves") > BRANCH**level).select("tree", "leaves", F.col("block").alias("index"), F.col("top").alias("digest"))
    upper = log.limit(0)
    for log in logs[1:]:
        upper = upper.unionAll(log)
    return logs[0], upper, roots.withColumnRenamed("top", "digest")


def _upper_places(levels: int):
    """Where the siblings stand of every node above a lowest builder's block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(tree, block, level, sibling, position(level, sibling, leaves))
                    for tree, block, leaves in zip(*(batch.column(c).to_pylist() for c in ("tree", "block", "leaves")))
                    for level in range(levels, height(leaves))
                    for sibling in siblings(level, block // BRANCH**(level - levels), leaves)
                    if sibling != block // BRANCH**(level - levels)]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), *[pa.int64()] * 4))],
                                  ["tree", "block", "level", "sibling", "place"])
    return run


def _prove(levels: int):
    """Add each leaf's proof, from its builder's stretch of the log."""
    def run(leaves: pa.Table, blocks: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("index")
        block = {name: blocks.column(name)[0].as_py() for name in ("block", "leaves", "nodes", "above", "beyond")}
        nodes, total, number, rows = block["nodes"], block["leaves"], block["block"], leaves.num_rows
        around = {(s["level"], s["sibling"]): s["digest"] for s in block["above"] or ()}

        def step(level: int, index: int, digest) -> list[str]:
            run = siblings(level, index, total)
            return ["".join(digest(s) for s in run if s < index), "".join(digest(s) for s in run if s > index)]

        upper: list[str] = []
        for level in range(levels, height(total)):
            upper += step(level, number // BRANCH**(level - levels), lambda s: around[level, s])
        paths = [upper + (block["beyond"] or [])]
        for level in reversed(range(min(levels, height(total)))):
            first = number * BRANCH**(levels - level)
            here = [nodes[position(level, i, rows)] for i in range(-(-rows // BRANCH**level))]
            paths = [step(level, first + i, lambda s: here[s - first]) + paths[i // BRANCH] for i in range(len(here))]
        return leaves.drop_columns(["block"]).append_column("proof", pa.array(paths, pa.list_(pa.string())))
    return run


def with_proofs(leaves: DataFrame, log: DataFrame, upper: DataFrame, beyond: DataFrame | None = None, levels: int = LEVELS) -> DataFrame:
    """Add ``proof`` to ``leaves``: for every level, the digests before the node
    and those after it, each as one text. ``beyond`` (``tree``, ``proof``) holds
    what follows above each tree's root."""
    top = log.select("tree", (F.col("first") + F.size("nodes") - 1).alias("place"), F.col("top").alias("digest"))
    inner = (upper.select("tree", "first", F.posexplode("nodes").alias("i", "digest"))
             .select("tree", (F.col("first") + F.col("i")).alias("place"), "digest"))
    places = log.select("tree", "block", "leaves").mapInArrow(_upper_places(levels), "tree string, block long, level long, sibling long, place long")
    above = (places.join(top.unionAll(inner), ["tree", "place"]).groupBy("tree", "block")
             .agg(F.collect_list(F.struct("level", "sibling", "digest")).alias("above")))
    blocks = log.select("tree", "block", "leaves", "nodes").join(above, ["tree", "block"], "left")
    if beyond is None:
        blocks = blocks.withColumn("beyond", F.lit(None).cast("array<string>"))
    else:
        blocks = blocks.join(beyond.select("tree", F.col("proof").alias("beyond")), "tree")
    rows = leaves.withColumn("block", F.floor(F.col("index") / BRANCH**levels))
    schema = ", ".join(f"`{name}` {kind}" for name, kind in leaves.dtypes) + ", proof array<string>"
    return rows.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(_prove(levels), schema)


def field_text(value: Column) -> Column:
    """A value so that no two lists of values read alike: ``-`` for null, else
    its length in UTF-8 bytes, a colon and the value."""
    text = value.cast("string")
    return F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def leaf_digest(*values: Column) -> Column:
    return F.sha2(F.concat(*map(field_text, values)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    levels = F.sequence(F.lit(0), F.size(proof) - 2, F.lit(2))
    above = F.aggregate(levels, leaf, lambda node, i: F.sha2(F.concat(F.get(proof, i), node, F.get(proof, i + 1)), 256))
    return F.when(F.size(proof) == 0, leaf).otherwise(above)


def manifest(rows: DataFrame, fields: tuple[str, ...], source: str = "source", key: str = "doc_id",
             received: dict[str, str] | None = None, levels: int = LEVELS) -> DataFrame:
    """Prove every row of a table to be part of it, and check received copies.

    ``fields`` make up a row's leaf. Leaves are ordered by ``key`` within each
    ``source``. ``received`` names columns that hold a field's value as it was
    received elsewhere; that copy is folded with the row's proof. A builder takes
    ``BRANCH ** levels`` neighbours.

    Returns per row ``key``, ``source``, ``leaf``, ``subroot`` (of its source),
    ``root``, ``proof`` (see ``with_proofs``), ``folded_root`` and ``verified``.
    Null sources and keys come first; a null source is one of its own. Repeated
    rows are leaves of their own, side by side. Rows that tie in ``key`` follow
    their digests. Other columns are ignored, and no rows give no result.
    """
    received = received or {}
    leaf = leaf_digest(*(F.col(f) for f in fields))
    same = F.lit(True)
    for field, copy in received.items():
        same &= F.col(field).eqNullSafe(F.col(copy))
    copied = F.when(same, leaf).otherwise(leaf_digest(*(F.col(received.get(f, f)) for f in fields)))
    tree = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))  # null before all names
    digests = written(rows.select(tree.alias("tree"), F.col(key).alias("key"), leaf.alias("digest"), copied.alias("received")), "leaf_digests")
    leaves = written(numbered(digests, "key", "digest", "received"), "leaves")
    log, upper, subroots = node_log(leaves, levels)

    tops = written(numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "name"), "subroots")
    top_log, top_upper, root = node_log(tops, levels)
    beyond = written(with_proofs(tops, top_log, top_upper, levels=levels).crossJoin(F.broadcast(root.select(F.col("digest").alias("root"))))  # one row
                     .select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", "proof"), "source_proofs")
    proven = with_proofs(leaves, log, upper, beyond, levels).join(beyond.drop("proof"), "tree")
    return (proven.withColumn("folded_root", fold(F.col("received"), F.col("proof")))
            .select(F.col("key").alias(key), F.when(F.col("tree") != "", F.substring("tree", 2, 1 << 30)).alias(source),
                    F.col("digest").alias("leaf"), "subroot", "root", "proof", "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
