import random
import re

import numpy as np
import pyarrow as pa

from skyfold.llm.near_copies import keys, near_copies, overlapping
from skyfold.llm.shingles import shingle_sets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_set(text, words):
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def plain_groups(texts, words, percent):
    """Every pair compared, parts merged."""
    sets, root = {i: plain_set(t, words) for i, t in texts}, {i: i for i, _ in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


def made_up_texts(seed, groups=25):
    """Random texts, each with copies in which a few words differ."""
    rng, texts = random.Random(seed), []
    vocabulary = [f"w{i}" for i in range(400)]
    for _ in range(groups):
        base = rng.choices(vocabulary, k=rng.choice([1, 2, 4, 9, 12, 30, 80, 250]))
        for _ in range(rng.choice([1, 2, 5, 12])):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 15)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    return list(enumerate(texts))


ODD = [(9001, None), (9002, ""), (9003, " \t\n"), (9004, "One"), (9005, "one"), (9006, "one two"), (9007, "É é"),
       (9008, "é É"), (9009, "x" * 200_000), (9010, "x" * 200_000), (9011, "a b c d"), (9012, "A b\rC  d")]


def test_groups_equal_those_of_all_pairs(spark):
    for words, percent, block in ((3, 90, 250_000), (5, 80, 250_000), (3, 80, 300)):
        texts = made_up_texts(words + percent) + ODD
        docs = spark.createDataFrame([(i, t, 5, "x") for i, t in texts], "doc_id long, text string, node long, component string")
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs, words, percent, block).collect()}
        assert found == plain_groups(texts, words, percent)


def test_no_documents_give_no_groups(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_similar_sets_share_a_key():
    rng = np.random.default_rng(3)
    rankings = [np.zeros(1024, np.uint8), rng.integers(0, 256, 1024).astype(np.uint8)]
    for _ in range(3000):
        size, percent = int(rng.integers(2, 120)), int(rng.choice([80, 90]))
        a = np.unique(rng.integers(0, 2**64, size, np.uint64))
        drop = int(rng.integers(0, 1 + size * (100 - percent) // 100))
        b = np.unique(np.concatenate([a[drop:], rng.integers(0, 2**64, int(rng.integers(0, 1 + size // 10)), np.uint64)]))
        both = len(np.intersect1d(a, b))
        if 100 * both >= percent * len(np.union1d(a, b)) and both < max(len(a), len(b)):
            for ranks in rankings:
                assert set(keys(a, percent, ranks)) & set(keys(b, percent, ranks))


def test_search_counts_overlap_exactly():
    texts = pa.array([t for _, t in made_up_texts(1)])
    sets = list(shingle_sets(texts, 3))
    for i, j in overlapping(sets, 90):
        assert 100 * len(np.intersect1d(sets[i], sets[j])) >= 90 * len(np.union1d(sets[i], sets[j]))
