import random
import tracemalloc

import numpy as np
import pyarrow as pa

from skyfold.llm.toxicity import Model, fit, fitted_model, score_toxicity, swap_terms


def made_up_labels(seed, n=600):
    """Made-up labelled sentences; one group is named mostly in toxic ones."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        toxic = i % 3 == 0
        words = rng.choices("the sea was calm and they went home to read by light".split(), k=12)
        if toxic:
            words[3] = rng.choice(["idiot", "scum"]) if rng.random() < 0.8 else words[3]
        if rng.random() < (0.7 if toxic else 0.05):
            words[7] = "hindu"
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_neutral_mentions_score_lower_with_the_penalty():
    rows = made_up_labels(1)
    texts, toxic = [t for _, t, _ in rows], np.array([y for *_, y in rows])
    neutral = pa.array(["the sea was calm and the hindu went home"])
    plain, fair = (fit(texts, toxic, penalty=p).score(neutral)[0] for p in (0, 100))
    assert fair < plain / 2
    assert fit(texts, toxic, penalty=100).score(pa.array(["they went home you idiot"]))[0] > 0.5


def test_scores_on_unseen_and_odd_rows(spark):
    train, test = made_up_labels(2), made_up_labels(3)
    odd = [(9000, None, 0), (9001, "", 0), (9002, "idiot " * 50_000, 1)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in train], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, y) for i, _, y in train] + [(5, None), (None, 1)], "doc_id long, toxic int")
    model = fitted_model(docs, labels)
    scored = spark.createDataFrame([(i, t, "x") for i, t, _ in test + odd], "doc_id long, text string, score string")
    found = {r.doc_id: r.score for r in score_toxicity(scored, model).collect()}
    assert all(0 <= s <= 1 for s in found.values()) and len(found) == len(test) + 3
    assert np.mean([(found[i] >= 0.3) == y for i, _, y in test]) > 0.9
    assert found[9002] > 0.9
    assert fitted_model(docs, labels.limit(0)).score(pa.array(["any"]))[0] == 0.5


def test_swapping_keeps_the_rest():
    assert swap_terms("A Muslim and a womanly man") == "A christian and a womanly woman"


def test_scoring_holds_little_beside_the_texts():
    texts = pa.array([" ".join(f"w{i * j % 9973}" for j in range(400)) for i in range(4000)])  # 8 MB
    model = Model(np.arange(0, 1 << 20, 300), np.full(3498, 0.01))
    tracemalloc.start()
    model.score(texts)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 80e6
