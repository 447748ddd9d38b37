"""Token counts of whole texts, huge ones counted in overlapping chunks.

A text up to ``STEP`` characters is counted at once. A longer one is cut into
chunks that overlap their neighbours and spread over all tasks, so no task has to
encode a huge document alone. A chunk starts anywhere, often inside a word, and
its first tokens are wrong until its words fall in step with the whole text's.

A word boundary is where the tokenizer's split of the text starts a new word; no
token crosses it, and what follows depends only on the text from there on. So
where two neighbours have a boundary in common, the left one's tokens before it
and the right one's after it are those of the whole text. Boundaries too close to
a chunk's end, where missing text could change them, don't count. If any overlap
of a document has no common boundary (a word longer than it), the document is cut
anew into chunks and overlaps that are ``WIDEN`` times as long.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm.common import read, written

#: Characters of a chunk and of its overlap with the next, and their growth.
STEP, OVERLAP, WIDEN = 16_384, 256, 4
#: Words whose counts a Python worker remembers.
REMEMBERED = 1_000_000

_SPACES = [chr(i) for i in range(0x3001) if chr(i).isspace()]
_WORKER: dict[str, TokenCounter] = {}


class TokenCounter:
    """Counts tokens with the tokenizer of a file.

    The tokenizer must split texts into words before it looks for tokens, and
    always start a word at a space that follows other signs, as byte-level BPE
    does. Strings of its special tokens count as those tokens.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = [len(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.margin = max(special, default=0) + 2  # text that can change a boundary before it
        self.known: dict[str, int] = {}

    @classmethod
    def of_worker(cls, path: str) -> TokenCounter:
        """This worker's counter, kept while the worker lives."""
        return _WORKER.get(path) or _WORKER.setdefault(path, cls(path))

    def count(self, text: str) -> int:
        """Tokens of a text, each distinct word encoded once."""
        spaces = _SPACES if not text.isascii() else _SPACES[:10]
        if any(s + " " in text for s in spaces):  # a space after white space starts no word
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        first, *words = text.split(" ")
        new = set(words).difference(self.known)
        if new:
            if len(self.known) + len(new) > REMEMBERED:
                self.known.clear()
                new = set(words)
            order = list(new)
            coded = self.tokenizer.encode_batch_fast([" " + w for w in order], add_special_tokens=False)
            self.known.update(zip(order, map(len, coded)))
        return len(self.tokenizer.encode(first, add_special_tokens=False).ids) + sum(map(self.known.__getitem__, words))

    def boundaries(self, text: str) -> tuple[list[tuple[int, int]], int]:
        """Starts of words with the number of tokens before each, and all tokens."""
        coded = self.tokenizer.encode(text, add_special_tokens=False)
        found, last = [], None
        for i, (word, (start, _)) in enumerate(zip(coded.word_ids, coded.offsets)):
            if word != last:
                found.append((start, i))
                last = word
        return found, len(coded.ids)


def _count(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter.of_worker(path)
        for batch in batches:
            counts = [counter.count(text) for text in batch.column("text").to_pylist()]
            yield pa.record_batch([*batch.drop_columns(["text"]).columns, pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])
    return run


def _cut(step: int, overlap: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text")):
                text = text.as_py()
                n = max(1, -(-(len(text) - overlap) // step))
                yield pa.record_batch([pa.array([row] * n, pa.int64()), pa.array(range(n), pa.int64()), pa.array([i == n - 1 for i in range(n)]),
                                       pa.array([text[i * step:(i + 1) * step + (overlap if i < n - 1 else len(text))] for i in range(n)], pa.string())],
                                      ["row", "chunk", "last", "text"])
    return run


def _encode(path: str, step: int, overlap: int):
    """For each edge between chunks, boundaries in the overlap with the tokens
    that its left chunk or its right chunk has before them. The end of a text is
    an edge that needs no right chunk."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter.of_worker(path)
        for batch in batches:
            rows: list[tuple] = []
            for row, chunk, last, text in zip(*(batch.column(c).to_pylist() for c in ("row", "chunk", "last", "text"))):
                found, total = counter.boundaries(text)
                if chunk:
                    rows += [(row, chunk - 1, at, None, before) for at, before in found if at < overlap]
                if last:
                    rows.append((row, chunk, 0, total, 0))
                else:
                    rows += [(row, chunk, at - step, before, None) for at, before in found if step <= at <= len(text) - counter.margin]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 5)], ["row", "edge", "at", "left", "right"])
    return run


def spliced_counts(texts: DataFrame, tokenizer: str, step: int = STEP, overlap: int = OVERLAP) -> DataFrame:
    """``row`` and ``n_tokens`` for ``texts`` (``row`` long, unique; ``text``),
    counted in chunks. ``overlap`` is less than ``step``."""
    done = None
    while True:
        chunks = (texts.select("row", "text").mapInArrow(_cut(step, overlap), "row long, chunk long, last boolean, text string")
                  .repartition("row", "chunk"))
        marks = chunks.mapInArrow(_encode(tokenizer, step, overlap), "row long, edge long, at long, left long, right long")
        common = (marks.groupBy("row", "edge", "at").agg(F.max("left").alias("left"), F.max("right").alias("right"))
                  .groupBy("row", "edge").agg(F.min_by(F.col("left") - F.col("right"), F.when((F.col("left") + F.col("right")).isNotNull(), F.col("at"))).alias("tokens")))
        # An edge without a common boundary has no tokens, and its document is cut anew.
        counted = written(common.groupBy("row").agg(F.sum("tokens").alias("n_tokens"), (F.count("tokens") == F.count("*")).alias("whole")), "spliced_counts")
        found = counted.where("whole").select("row", "n_tokens")
        done = found if done is None else done.unionAll(found)
        left = counted.where("not whole").select("row")
        if left.isEmpty():
            return done
        texts = texts.join(left, "row", "left_semi")
        step, overlap = step * WIDEN, overlap * WIDEN


def token_counts(docs: DataFrame, tokenizer: str, step: int = STEP, overlap: int = OVERLAP) -> DataFrame:
    """Bytes in UTF-8 and tokens of every row of ``docs`` (``doc_id``, ``text``).

    ``tokenizer`` is the path of a tokenizer file that the executors can read; no
    special tokens are added. Null texts are empty and have no tokens. Repeated
    rows and null ids are counted like any others, and other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    short = docs.where(F.char_length("text") <= step).mapInArrow(_count(tokenizer), "doc_id long, n_bytes long, n_tokens long")
    long = written(docs.where(F.char_length("text") > step).withColumn("row", F.monotonically_increasing_id()), "long_texts")
    counts = spliced_counts(long, tokenizer, step, overlap)
    return short.unionAll(long.drop("text").join(counts, "row").select("doc_id", "n_bytes", "n_tokens"))


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 512) -> DataFrame:
    """Tokens of every document, and whether they are more than ``limit``."""
    counts = token_counts(read(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
