import numpy as np

from skyfold.llm.bit_sliced import Block, top_products
from skyfold.llm.vector_tree import Tree, nearest_vectors

VECTORS = "vec_id long, embedding array<float>, score string"


def made_up_vectors(n, size, seed=5):
    rng = np.random.default_rng(seed)
    found = rng.normal(size=(n, size)) * rng.choice([0.01, 0.1, 3], size=(n, 1))
    found[n // 2:n // 2 + 15] = found[0]  # ties
    return found.astype(np.float32)


def plain_top(vectors, k):
    whole = {i: np.floor(1024 * np.asarray(v, np.float64)).astype(np.int64) for i, v in vectors}
    return {(q, r + 1, i, s) for q in whole if q % 100 == 0 for r, (s, i) in enumerate(
        sorted(((int(whole[q] @ v), i) for i, v in whole.items() if i != q), key=lambda x: (-x[0], x[1]))[:k])}


def test_block_keeps_every_best_row():
    rng = np.random.default_rng(1)
    for rows in (1, 11, 64, 700):
        for top in (1, 30, 40_000):
            values = rng.integers(-top, top + 1, (rows, 8))
            block, query = Block(np.arange(rows), values), rng.integers(-top, top + 1, 8)
            at, scores = block.top(query, 11)
            assert (scores == values[at] @ query).all()
            assert sorted(scores)[-11:] == sorted(values @ query)[-11:]


def test_top_products_equal_a_full_scan(spark):
    rows = list(enumerate(made_up_vectors(900, 16).tolist()))
    rows += [(1000, [40_000.0] + [0.0] * 15), (1001, [-3e6] * 16)]
    odd = [(2000, None), (2100, []), (2200, [float("nan")] * 16), (2300, [None] * 16), (2401, [float("inf")] * 16)]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], VECTORS)
    found = top_products(df, df.where("vec_id % 100 = 0"), block_rows=250)
    assert {tuple(r) for r in found.collect()} == plain_top(rows, 10)
    assert top_products(df.limit(0), df.limit(0)).count() == 0


def test_numbers_beyond_64_bits(spark):
    df = spark.createDataFrame([(0, [1e30, 1.0]), (1, [1e30, 0.0]), (2, [-1e38, 0.0]), (3, [1.0, 2.0])], "vec_id long, embedding array<float>")
    found = [(r.vec_id, r.score) for r in top_products(df, df.where("vec_id = 0")).orderBy("rank").collect()]
    assert found == [(1, 2**63 - 1), (3, 2**63 - 1), (2, 1 - 2**63)]


def plain_nearest(vectors, k):
    whole = {i: np.asarray(v, np.float64) for i, v in vectors}
    return {q: [i for _, i in sorted((np.sqrt(((whole[q] - v) ** 2).sum()), i) for i, v in whole.items() if i != q)[:k]]
            for q in whole if q % 100 == 0}


def test_nearest_vectors_reach_the_recall(spark):
    rows = list(enumerate(made_up_vectors(1500, 12, seed=9).tolist()))
    odd = [(2000, None), (2100, []), (2200, [0.0] * 12), (2300, [None] * 12), (2401, [float("inf")] * 12)]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], VECTORS)
    best, found, whole = plain_nearest(rows, 10), {}, dict(rows)
    for r in nearest_vectors(df, df.where("vec_id % 100 = 0"), block_rows=400).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert r.rank == len(found[r.query_id])
        assert np.isclose(r.score, np.linalg.norm(np.subtract(whole[r.query_id], whole[r.vec_id])), rtol=1e-12)
    assert set(found) == set(best)
    assert np.mean([len(set(found[q]) & set(best[q])) / 10 for q in best]) >= 0.9
    assert nearest_vectors(df.limit(0), df.limit(0)).count() == 0


def test_tree_visits_leaves_nearest_first():
    vectors = made_up_vectors(600, 5).astype(np.float64)
    tree = Tree(vectors, leaf_rows=20)
    leaves = tree.leaf_of(vectors)
    assert len(set(leaves)) > 10
    assert sorted(tree.visit(vectors[3], tree.n_leaves)) == list(range(tree.n_leaves))
    assert np.mean([leaves[i] in list(tree.visit(vectors[i], 2)) for i in range(600)]) > 0.9


def test_lonely_queries_reach_the_recall_too(spark):
    # Most rows crowd together; the queries sit in groups of three far from them.
    rng = np.random.default_rng(4)
    crowd = rng.normal(size=(20, 12))[rng.integers(0, 20, 3000)] * 4 + rng.normal(size=(3000, 12))
    lonely = (rng.normal(size=(60, 12)) * 6).repeat(3, 0) + rng.normal(size=(180, 12)) * 0.1
    vectors = np.concatenate([crowd, lonely]).astype(np.float32)
    ids = [100 * i + 1 for i in range(3000)] + [100 * i for i in range(180)]
    rows = list(zip(ids, vectors.tolist()))
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], VECTORS)
    best, found = plain_nearest(rows, 10), {}
    for r in nearest_vectors(df, df.where("vec_id % 100 = 0")).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    assert {len(f) for f in found.values()} == {10}
    assert np.mean([len(found[q] & set(best[q])) / 10 for q in best]) >= 0.9
