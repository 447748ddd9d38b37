import hashlib

import pytest
from pyspark.sql import functions as F

from skyfold.llm.merkle_log import height, manifest, position


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(nodes):
    """Root and, for each leaf, its siblings by level."""
    above, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, j in enumerate(at):
            first = j - j % 3
            above[i].append(("".join(nodes[first:j]), "".join(nodes[j + 1:first + 3])))
            at[i] = j // 3
        nodes = [sha("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], above


@pytest.mark.parametrize("leaves", [1, 2, 3, 4, 9, 10, 28, 82])
def test_positions_number_the_nodes_as_they_are_completed(leaves):
    order, counts = [], [0] * (height(leaves) + 1)
    for _ in range(leaves):
        level = 0
        while True:
            order.append((level, counts[level]))
            counts[level] += 1
            last = counts[level] == -(-leaves // 3**level)
            if level == height(leaves) or counts[level] % 3 and not last:
                break
            level += 1
    assert [position(level, i, leaves) for level, i in order] == list(range(len(order)))


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_proofs_equal_those_of_a_plain_tree(spark, levels):  # with low builders, small trees need several stages
    rows = [(i, "a", f"text\n{i}") for i in range(40)] + [(i, None, None) for i in range(5)] + [(7, "é", "x"), (None, "z", "y")]
    rows += [(3, "b", "same"), (3, "b", "same"), (3, "b", "other"), (None, "b", "")]
    df = spark.createDataFrame([(*r, 0, "clash") for r in rows], "doc_id long, source string, text string, tree int, proof string")
    df = df.repartition(3).withColumn("received", F.translate("text", "\n", ""))
    got = manifest(df, ("doc_id", "source", "text"), received={"text": "received"}, levels=levels).collect()

    trees = {}
    for source in sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees[source] = (own, *plain_tree([leaf(r) for r in own]))
    root, beyond = plain_tree([t[1] for t in trees.values()])
    want = []
    for (own, subroot, above), rest in zip(trees.values(), beyond):
        for row, path in zip(own, above):
            node = leaf((*row[:2], row[2] and row[2].replace("\n", "")))
            for before, after in path + rest:
                node = sha(before + node + after)
            want.append((str(row[0]), str(row[1]), leaf(row), subroot, root, "".join(x + y for x, y in path + rest), node, node == root))
    assert sorted((str(r.doc_id), str(r.source), r.leaf, r.subroot, r.root, "".join(r.proof), r.folded_root, r.verified) for r in got) == sorted(want)
    assert sum(not r.verified for r in got) == 40


def test_small_tables(spark):
    df = spark.createDataFrame([(5, "a", "x")], "doc_id long, source string, text string")
    one = manifest(df, ("doc_id", "text")).first()
    assert one.leaf == one.subroot == one.root == sha("1:51:x") and one.proof == [] and one.verified
    assert manifest(df.limit(0), ("doc_id", "text")).count() == 0
