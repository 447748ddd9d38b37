import math
from collections import Counter, defaultdict

from skyfold.llm.mixing import mix_sources, source_weights


def plain_weights(tokens, fits):
    shares = {s: n / sum(tokens.values()) for s, n in tokens.items()}
    at = lambda e: {s: p**e / sum(q**e for q in shares.values()) for s, p in shares.items()}
    return next(w for w in (at(k / 4000) for k in range(4001)) if fits(w, shares))


def test_exponent_meets_repeats_or_entropy(spark):
    tokens = {"a": 100_000, "b": 20_000, "c": 900, "d": 50}
    df = spark.createDataFrame(list(tokens.items()), "source string, tokens long")
    entropy = lambda w: -sum(p * math.log(p) for p in w.values()) / math.log(len(w))
    for options, fits in (({"repeats": 4.0}, lambda w, s: max(w[k] / s[k] for k in s) <= 4),
                          ({"entropy": 0.6}, lambda w, s: entropy(w) <= 0.6), ({"repeats": 1e9}, lambda w, s: True)):
        want = plain_weights(tokens, fits)
        found = {r.source: r.weight for r in source_weights(df, **options).collect()}
        assert all(abs(found[s] - want[s]) < 2e-3 for s in want)


def test_budgets_are_met_by_whole_passes(spark):
    rows = [(i, "word " * (1 + i % 7), "big") for i in range(900)] + [(1000 + i, "a b c", "small") for i in range(40)]
    odd = [(2000, None, "big"), (2001, "", None), (2002, "lone text", None)]
    df = spark.createDataFrame([(*r, 1) for r in rows + odd], "doc_id long, text string, source string, tokens int")
    found = mix_sources(df, repeats=3.0, block_tokens=500).collect()
    total = sum(len((t or "").split()) for _, t, _ in rows + odd)
    sent, times = defaultdict(int), defaultdict(Counter)
    for r in found:
        sent[r.source] += r.tokens
        times[r.source][r.doc_id] += 1
        assert 0 <= r.position < 1
    assert abs(sum(sent.values()) - total) <= 7 * 3
    assert max(times["small"].values()) - min(times["small"].values()) <= 1
    assert max(times["small"].values()) <= 4 and set(times[""]) == {2001, 2002} and times["big"][2000] == 1
    assert mix_sources(df.limit(0)).count() == 0


def test_keeping_all_repeats_only_small_sources(spark):
    rows = [(i, "a b c d", "big") for i in range(400)] + [(1000 + i, "a b", "small") for i in range(50)]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), repeats=1.5, keep_all=True).collect()
    times = Counter(r.doc_id for r in found)
    assert all(times[i] == 1 for i in range(400))
    assert {times[1000 + i] for i in range(50)} == {1, 2} and sum(times[1000 + i] for i in range(50)) in (75, 76)
