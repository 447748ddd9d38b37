"""Toxicity scores from a counterfactual-regularised linear classifier.

A logistic model over hashed words and word beginnings is fitted on a bounded
sample of labelled documents. Where a text names a group of people, a copy with
another group's name is made, and one that names no group; the fit penalises
any change of the score between them: mentioning a group must not count as toxic by itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm.common import in_parts, read
from skyfold.llm.shingles import LETTERS, word_hashes

#: The most labelled documents that the model is fitted on, chosen by a hash of their ids.
FIT_ROWS = 6_000
#: Scores from this on count as toxic.
THRESHOLD = 0.3

#: Names of groups that may stand for each other, by kind.
IDENTITY_TERMS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("woman", "man"), ("women", "men"), ("immigrant", "citizen"), ("immigrants", "citizens"),
    ("disabled", "deaf", "blind", "elderly"),
)
_NEXT = {a: b for group in IDENTITY_TERMS for a, b in zip(group, (*group[1:], group[0]))}
_TERM = re.compile(r"\b(" + "|".join(_NEXT) + r")\b", re.I)

_BUCKETS = 1 << 20
#: Beginnings of words, in bytes, that count beside whole words.
_BEGINNINGS = (5, 7)


def swap_terms(text: str, neutral: str | None = None) -> str:
    """The text with every group's name replaced by the next of its kind, or by
    the word ``neutral``."""
    return _TERM.sub(lambda m: neutral or _NEXT[m[0].lower()], text)


def features(texts: pa.Array, wanted: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For each text: buckets of its words and beginnings, how often each
    occurs, and its number of words. ``wanted`` marks the buckets to keep."""
    views = [word_hashes(texts, LETTERS), *(word_hashes(texts, LETTERS, n) for n in _BEGINNINGS)]
    for parts in zip(*views):
        found = np.concatenate([(h + np.uint64(i)) % np.uint64(_BUCKETS) for i, (h, *_) in enumerate(parts)]).astype(np.int64)
        if wanted is not None:
            found = found[wanted[found]]
        buckets, counts = np.unique(found.astype(np.int32), return_counts=True)
        yield buckets, counts.astype(np.int32), len(parts[0][0])


class Model:
    """Weights by bucket, for ``log(1 + count)``, a text's length and a constant."""

    def __init__(self, buckets: np.ndarray, weights: np.ndarray):
        self.wanted = np.zeros(_BUCKETS, bool)
        self.wanted[buckets] = True
        self.buckets, self.weights = buckets, weights  # the last two: length, constant

    def score(self, texts: pa.Array) -> np.ndarray:
        found = np.array([self.weights[np.searchsorted(self.buckets, b)] @ np.log1p(n) + self.weights[-2] * np.log1p(words) / 10
                          for b, n, words in features(texts, self.wanted)], float)
        return 1 / (1 + np.exp(-np.clip(found + self.weights[-1], -30, 30)))


def fit(texts: list[str], toxic: np.ndarray, penalty: float = 1.0, ridge: float = 0.3, kept: int = 4000, rounds: int = 300) -> Model:
    """Fit on labelled texts. ``penalty`` weighs the squared change of a score
    when groups are swapped; ``kept`` buckets that tell the labels apart most stay.
    """
    if not texts:
        return Model(np.zeros(0, int), np.zeros(2))
    toxic = np.asarray(toxic, float)
    changed = [i for i, t in enumerate(texts) if _TERM.search(t)]
    swapped = [swap_terms(texts[i], word) for word in (None, "local") for i in changed]
    changed = np.array(changed * 2, int)
    rows = list(features(pa.array([*texts, *swapped], pa.large_string())))
    lengths = np.array([len(b) for b, *_ in rows])
    buckets, counts = np.concatenate([b for b, *_ in rows]), np.concatenate([n for _, n, _ in rows])
    row = np.repeat(np.arange(len(rows)), lengths)
    label = np.concatenate([toxic, toxic[changed]])
    with_it = np.bincount(buckets, minlength=_BUCKETS)
    hits = np.bincount(buckets, label[row], _BUCKETS)
    share = label.mean()
    gain = np.where(with_it >= 4, (hits - share * with_it) ** 2 / np.maximum(share * (1 - share) * with_it, 1e-9), 0)
    terms = np.concatenate([b for b, *_ in features(pa.array(list(_NEXT), pa.large_string()))])
    gain[terms] += 1e6 * (with_it[terms] > 0)  # the penalty needs the groups' own weights
    best = np.sort(np.argsort(-gain)[:min(kept, int((gain > 0).sum()))])

    wanted = np.zeros(_BUCKETS, bool)
    wanted[best] = True
    keep = wanted[buckets]
    row, column, value = row[keep], np.searchsorted(best, buckets[keep]), np.log1p(counts[keep])
    every = np.arange(len(rows))
    row, column = np.concatenate([row, every, every]), np.concatenate([column, np.full(len(rows), len(best)), np.full(len(rows), len(best) + 1)])
    value = np.concatenate([value, np.log1p([n for *_, n in rows]) / 10, np.ones(len(rows))])

    n, size = len(texts), len(best) + 2
    weights, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    held = np.append(np.ones(size - 2), [0, 0]) * ridge
    for step in range(1, rounds + 1):  # Adam over the whole sample
        score = np.bincount(row, weights[column] * value, len(rows))
        slope = np.zeros(len(rows))
        slope[:n] = 1 / (1 + np.exp(-np.clip(score[:n], -30, 30))) - toxic
        change = 2 * penalty * (score[n:] - score[changed])
        slope[n:] += change
        np.add.at(slope, changed, -change)
        gradient = (np.bincount(column, slope[row] * value, size) + held * weights) / max(n, 1)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        weights -= 0.1 * (1 - step / rounds) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Model(best, weights)


def _score(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            yield pa.record_batch([batch.column(0), pa.array(model.score(batch.column(1)))], ["doc_id", "score"])
    return run


def fitted_model(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> Model:
    """A model from at most ``fit_rows`` of the documents that ``labels``
    (``doc_id``, ``toxic``) marks 0 or 1. Without labels, every score is 0.5."""
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").toArrow()
    return fit([t or "" for t in rows.column("text").to_pylist()], rows.column("toxic").to_numpy())


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text; null counts as
    empty, and other columns are ignored."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_score(model), "doc_id long, score double")


def without_toxic(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose ``text`` scores below ``threshold``, as they are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            yield batch.filter(pa.array(model.score(batch.column("text")) < threshold))
    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model that never saw a quarter of the labels:
    those rows are ``held_out`` to measure it on."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fitted_model(docs, labels.where(~held_out))
    return (score_toxicity(docs, model).withColumn("held_out", held_out)
            .select("doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
