"""Packing token sequences of a fixed length with a controlled mixture.

Documents are tokenized once and cut into pieces of up to ``PIECE`` tokens.
Pieces are dealt to buckets by hash. In a bucket, every source has a queue, and
deficit round-robin fills one sequence after another: each sequence credits a
source with its share of the tokens, the source with the largest credit sends
next, and what it sent too much or too little counts on in the next sequence. A
bucket starts with the credit that the buckets before it left over, which follows
from their token counts, so the mixture holds across tasks without a serial run.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from itertools import filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfold.llm.common import in_parts, read, written

#: Tokens of a sequence, of the longest piece, and of a bucket, about.
SEQUENCE, PIECE, BUCKET = 2048, 256, 8_000_000
#: The id that ends every document.
END = 1
#: Distinct words whose ids a Python worker remembers.
REMEMBERED = 1_000_000

_WORKER: dict[str, WordIds] = {}


#: Latin words with signs behind them, the bulk of most texts, one a line, and how
#: the tokenizer writes their bytes (unprintable ones from 256 on).
_PLAIN = re.compile(r"^(?:([a-zß-öø-ÿ]+)([!-/:-@\[-`{-~]*)|.*)$", re.M)
_BYTES = {b: 256 + i for i, b in enumerate((*range(0x21), *range(0x7F, 0xA1), 0xAD))}
_LINE = chr(_BYTES[ord("\n")])


class WordIds:
    """Token ids of texts, each distinct word tokenized once.

    The tokenizer ignores case and never joins tokens across white space or
    between letters and signs, so a text's ids are those of its words in a row,
    and a plain word's are those of its letters and of the signs behind them.
    Texts that hold the tokenizer's special strings are tokenized whole. Ids are
    kept and joined as bytes, four for each.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = Tokenizer(self.tokenizer.model)  # without the steps that plain words don't need
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, bytes] = {}
        self.stems: dict[str, bytes] = {"": b""}
        self.signs: dict[str, bytes] = {"": b""}

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _learn(self, new: list[bytes]) -> None:
        words = b"\n".join(new).decode()
        split = _PLAIN.findall(words.lower())
        stems = list({stem for stem, _ in split}.difference(self.stems))
        if stems:
            written = "\n".join(stems).encode().decode("latin-1").translate(_BYTES).split(_LINE)
            coded = self.letters.encode_batch_fast(written, add_special_tokens=False)
            self.stems.update(zip(stems, [array("I", x.ids).tobytes() for x in coded]))
        for signs in {signs for _, signs in split}.difference(self.signs):
            self.signs[signs] = self._whole(signs)
        odd = [word for word, (stem, _) in zip(words.split("\n"), split) if not stem]
        rest = iter(self.tokenizer.encode_batch_fast(odd, add_special_tokens=False))
        self.known.update(zip(new, [self.stems[stem] + self.signs[signs] if stem else array("I", next(rest).ids).tobytes() for stem, signs in split]))

    def encode(self, text: bytes) -> bytes:
        """The ids of a text in UTF-8."""
        if any(special in text for special in self.special):
            return self._whole(text.decode())
        words = text.split()  # of bytes: at ASCII white space only
        new = set(filterfalse(self.known.__contains__, words))
        if new:
            if len(self.known) + len(new) > REMEMBERED:
                self.known.clear()
                self.stems = {"": b""}
                new = set(words)
            self._learn(list(new))
        return b"".join(map(self.known.__getitem__, words))


def _pieces(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _WORKER.get(path) or _WORKER.setdefault(path, WordIds(path))  # kept while the worker lives
        end = array("I", [END]).tobytes()
        for batch in in_parts(batches):
            rows = ([], [], [], [], [], [])
            for doc, source, text in zip(batch.column("doc_id").to_pylist(), batch.column("source").to_pylist(),
                                         batch.column("text").cast(pa.binary()).to_pylist()):
                ids = coder.encode(text) + end
                for start in range(0, len(ids), 4 * PIECE):
                    piece = ids[start:start + 4 * PIECE]
                    for column, value in zip(rows, (doc, source, start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4)):
                        column.append(value)
            yield pa.record_batch([pa.array(rows[0], pa.int64()), pa.array(rows[1], pa.string()), *(pa.array(x, pa.int64()) for x in rows[2:])],
                                  ["doc_id", "source", "start", "length", "ids_crc32", "doc_tokens"])
    return run


def fill(lengths: list[int], sources: list[int], shares: np.ndarray, credit: np.ndarray,
         size: int = SEQUENCE) -> Iterator[tuple[int, int, int]]:
    """Deficit round-robin over the queues of ``sources``.

    Yields (piece, sequence, offset) for every piece. ``shares`` are the target
    shares of the sources, ``credit`` the tokens they are owed at the start. A
    source sends the longest piece that still fits, so little room is left over.
    """
    queues: list[list[tuple[int, int]]] = [[] for _ in shares]
    for i, (length, source) in enumerate(zip(lengths, sources)):
        queues[source].append((length, -i))
    for queue in queues:
        queue.sort()
    credit, left, sequence = credit.astype(float), len(lengths), 0
    waiting = np.array([bool(q) for q in queues])
    while left:
        room, credit = size, credit + shares * size
        turn = np.where(waiting, credit, -np.inf)  # sources that may still send to this sequence
        while turn[source := int(turn.argmax())] > -np.inf:
            queue = queues[source]
            at = bisect_right(queue, (room, 1)) - 1
            if at < 0:
                turn[source] = -np.inf
                continue
            length, i = queue.pop(at)
            yield -i, sequence, size - room
            room, left = room - length, left - 1
            credit[source] -= length
            turn[source] -= length
            if not queue:
                turn[source], waiting[source] = -np.inf, False
        sequence += 1


def _pack(group: pa.Table) -> pa.Table:
    group = group.combine_chunks().sort_by([("doc_id", "ascending"), ("start", "ascending")])
    keys, sources = np.unique(group.column("source").to_numpy(), return_inverse=True)
    shares, credit = np.zeros(len(keys)), np.zeros(len(keys))
    shares[sources], credit[sources] = group.column("share").to_numpy(), group.column("credit").to_numpy()
    sequence, offset = np.zeros(len(sources), np.int64), np.zeros(len(sources), np.int64)
    for i, s, o in fill(group.column("length").to_pylist(), sources.tolist(), shares, credit):
        sequence[i], offset[i] = s, o
    bucket = group.column("bucket").to_numpy().astype(np.int64)
    return (group.drop_columns(["bucket", "share", "credit"])
            .append_column("sequence_id", pa.array((bucket << 32) + sequence)).append_column("offset", pa.array(offset)))


def pack(docs: DataFrame, tokenizer: str, shares: DataFrame | None = None) -> DataFrame:
    """Pack all documents (``doc_id``, ``text``, ``source``) into sequences of
    at most ``SEQUENCE`` tokens.

    ``tokenizer`` is the path of a tokenizer file that the executors can read.
    ``shares`` (``source``, ``share``) sets target proportions; by default they
    are the sources' shares of all tokens, which every sequence then has. When
    a source runs out, the others fill its room: every token is packed once.
    Returns a row per piece: ``doc_id``, ``source``, ``start``, ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``. Null texts are
    empty and hold the end id alone; a null source is a source named ''.
    """
    chosen = docs.select(F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("source"), F.coalesce("text", F.lit("")).alias("text"))
    pieces = written(chosen.mapInArrow(_pieces(tokenizer), "doc_id long, source string, start long, length long, ids_crc32 long, doc_tokens long"), "pieces")
    total = pieces.agg(F.sum("length")).first()[0] or 0
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(total // BUCKET + 1)).cast("int"))

    counts = pieces.groupBy("bucket", "source").agg(F.sum("length").alias("tokens"))
    if shares is None:
        shares = counts.groupBy("source").agg((F.sum("tokens") / F.lit(max(total, 1))).alias("share"))
    sums = counts.groupBy("bucket").agg(F.sum("tokens").alias("all"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)  # one row a bucket
    sums = sums.select("bucket", F.coalesce(F.sum("all").over(before), F.lit(0)).alias("all_before"))
    own = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    owed = (counts.withColumn("own_before", F.coalesce(F.sum("tokens").over(own), F.lit(0)))
            .join(sums, "bucket").join(shares.select("source", "share"), "source", "left")
            .select("bucket", "source", F.coalesce("share", F.lit(0.0)).cast("double").alias("share"),
                    (F.coalesce("share", F.lit(0.0)) * F.col("all_before") - F.col("own_before")).cast("double").alias("credit")))
    return (pieces.join(owed, ["bucket", "source"])
            .select("doc_id", "source", "start", "length", "ids_crc32", "doc_tokens", "bucket", "share", "credit")
            .groupBy("bucket").applyInArrow(_pack, "doc_id long, source string, start long, length long, ids_crc32 long, "
                                                   "doc_tokens long, sequence_id long, offset long"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed with the word-level tokenizer of TOKENIZER_DIR."""
    return pack(read(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
