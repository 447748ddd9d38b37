"""Every stage on small tables with odd rows."""

import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents made up for the test: copies, repeated and missing ids, gaps."""
    rng, folder = random.Random(2), tmp_path_factory.mktemp("tables")
    texts = {i: words(rng, 60) for i in range(60)}
    texts |= {100 + i: texts[i] + (" more" if i % 2 else "") for i in range(20)}
    texts |= {200 + i: words(rng, 40) + " vile filth" for i in range(30)}
    rows = [(i, t, "en", "small" if i < 8 else "big", len(t), "x") for i, t in texts.items()]
    rows += [(40, texts[40], "en", "big", 1, "x"), (41, words(rng, 50), None, "big", 1, "x")]
    rows += [(None, words(rng, 50), "en", None, 1, None), (None, None, None, None, None, None), (500, None, "en", "big", 0, "x"), (501, "", "en", "big", 0, "x")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(200 <= i < 300)) for i in texts]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_stages_decide_as_promised(spark, corpus):
    docs = corpus_pipeline.read(spark, corpus, "documents")
    clean = corpus_pipeline.drop_toxic(spark, docs, corpus)
    ids = Counter(r.doc_id for r in clean.collect())
    assert not any(200 <= (i or 0) < 300 for i in ids) and all(ids[i] for i in range(60)) and ids[None] == 2

    single = corpus_pipeline.drop_near_copies(spark, clean, corpus)
    kept = Counter(r.doc_id for r in single.collect())
    assert kept == Counter([*range(60), None, None, 500, 501]) and single.columns == docs.columns

    masked = corpus_pipeline.mask_personal_data(spark, single, corpus)
    assert masked.schema == docs.schema and masked.count() == single.count()

    mixed = Counter(r.doc_id for r in corpus_pipeline.repeat_small_sources(spark, masked, corpus).collect())
    assert set(mixed) == set(kept) and max(mixed[i] for i in range(8, 60)) <= 2 and sum(mixed.values()) >= sum(kept.values())
    assert mixed[None] % 2 == 0


def test_repeated_rows_are_not_multiplied(spark, corpus):
    docs = corpus_pipeline.read(spark, corpus, "documents")
    assert 2 <= corpus_pipeline.repeat_small_sources(spark, docs, corpus).where("doc_id = 40").count() <= 4


def test_small_sources_are_evened_out(spark):
    rows = [(i, words(random.Random(i), 20), "en", "big" if i < 90 else "small", 1, "x") for i in range(120)]
    mixed = Counter(r.source for r in corpus_pipeline.repeat_small_sources(spark, spark.createDataFrame(rows, SCHEMA), "").collect())
    assert mixed == {"big": 90, "small": 90}


def test_an_empty_corpus_gives_nothing(spark, corpus):
    docs = corpus_pipeline.read(spark, corpus, "documents").limit(0)
    for name, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs, corpus).count() == 0, name
