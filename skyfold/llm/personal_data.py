"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict rules find the certain cases. Beyond them, generators with high recall
propose spans that look alike (numbers without their prefix, addresses written
around the sign), which may overlap. Boosted trees judge each proposal by its
format and context; they learn from proposals that the strict rules confirm, in
all documents. Proposals with the same format and context are counted where the
texts are, so what is brought together is a short table, not texts.

What the rules don't confirm may still be personal data, so the trees' score is
the chance to be confirmed, not to be right. Per kind, a proposal has to reach
half the mean score of confirmed ones: then it is more likely right than wrong.
The threshold rises further where needed to keep the wanted precision among
proposals that are known to be right or wrong. Both are measured on the half of
the texts that the trees did not see; a hash of the text says which half it is in.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm.common import in_parts, read

KINDS = ("email", "ip", "card", "phone")
#: Formats that a task counts before it passes them on.
HELD_FORMATS = 50_000
#: Share of accepted proposals that must be right.
PRECISION = 0.98

Span = tuple[str, int, int]

_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: A country code in front is left out, so that numbers with and without one look alike.
_CODE = re.compile(r"\+[0-9]{1,3}[\x20-]?$")
_NUMBER = re.compile(r"(?<![0-9A-Za-z+])\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,18}(?![0-9A-Za-z])")
_SPELT = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}\x20?(?:\(at\)|\[at\]|@)\x20?[A-Za-z0-9-]{1,63}(?:\x20?(?:\(dot\)|\[dot\]|\.)\x20?[A-Za-z0-9-]{1,63}){1,4}", re.I)
#: Every text with a proposal matches this.
_MAY_PROPOSE = r"(?i)[0-9]([\x20().-]{0,2}[0-9]){6}|@|\(at\)|\[at\]"
_HINTS = tuple(re.compile(x, re.I) for x in (r"mail|contact", r"\bip\b|host|server", r"card|visa|credit", r"phone|\btel|call|mobile|fax"))


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _is_byte(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) < 4 and int(number or "0") <= 255


def strict_spans(text: str) -> list[Span]:
    """What the rules find: per kind from left to right without overlap; a
    match that fails its check is dropped."""
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL_END.match(text, start - 1):
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at)):
            end = m.end()
            found.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(map(_is_byte, m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c in "0123456789" for c in m[0]) <= 15]
    return found


def proposals(text: str) -> list[tuple[Span, list[float]]]:
    """Spans that may be personal data, with features of format and context."""
    found = []
    for kinds, pattern in (((1, 2, 3), _NUMBER), ((0,), _SPELT)):
        for m in pattern.finditer(text):
            start, end, part = *m.span(), m[0]
            groups = re.findall("[0-9]+", part)
            digits, before = "".join(groups), _CODE.sub("", text[max(0, start - 30):start])
            shape = [len(part), len(digits), len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0),
                     part.count("."), part.count("-"), part.count(" "), part.count("("), float(bool(digits) and luhn(digits)),
                     float(all(int(g[:4]) <= 255 for g in groups)), float(before[-1:].isalnum()), float(text[end:end + 1].isalnum()),
                     sum(c.isdigit() for c in before)]
            found += [((KINDS[k], start, end), [k, *shape, float(bool(_HINTS[k].search(before)))]) for k in kinds]
    return found


def judged(text: str) -> list[tuple[list[float], bool | None]]:
    """Features of each proposal, and whether it is right: yes if the strict rules
    confirm it, no if they find another kind there or its format rules it out,
    else unknown."""
    if not (seen := proposals(text)):
        return []
    sure, found = strict_spans(text), []
    for (kind, start, end), values in seen:
        kinds = {k for k, s, e in sure if s < end and start < e}
        digits = re.sub("[^0-9]", "", text[start:end])
        possible = {"email": True, "ip": len(re.findall("[0-9]+", text[start:end])) == 4, "phone": 9 <= len(digits) <= 15,
                    "card": 13 <= len(digits) <= 19 and luhn(digits)}[kind]
        found.append((values, True if kind in kinds else False if kinds or not possible else None))
    return found


def count_formats(texts: Iterable[str]) -> Counter[tuple[float, ...]]:
    """How often proposals with the same features and verdict occur: whether the
    trees learn from the text, the verdict (1, 0, or -1 if unknown), the features."""
    return Counter((float(zlib.crc32(text.encode()) % 2), -1.0 if right is None else float(right), *map(float, values))
                   for text in texts for values, right in judged(text))


class Trees:
    """Gradient-boosted trees of fixed depth for a yes-or-no label of rows that
    occur ``times`` each (default: once)."""

    def __init__(self, x: np.ndarray, y: np.ndarray, times: np.ndarray | None = None, trees: int = 40, depth: int = 3, rate: float = 0.3):
        self.depth, self.trees = depth, []
        times = np.ones(len(y)) if times is None else times
        self.start = float(np.log((times @ y + 1) / (times @ (1 - y) + 1)))
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 33)[1:-1], weights=times, method="inverted_cdf")) for column in x.T]
        bins = [np.searchsorted(c, column, "left") for c, column in zip(cuts, x.T)]  # bin <= i means value <= cut i
        score = np.full(len(y), self.start)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-score))
            slope, curve = times * (y - p), times * p * (1 - p)
            node, splits, n = np.zeros(len(y), int), [], 1
            for _ in range(depth):
                best = np.full(n, 1e-6)
                feature, cut = np.zeros(n, int), np.full(n, np.inf)
                for f, (edges, b) in enumerate(zip(cuts, bins)):
                    width = len(edges) + 1
                    g, h = (np.cumsum(np.bincount(node * width + b, v, n * width).reshape(n, width), 1) for v in (slope, curve))
                    gain = g**2 / (h + 1) + (g[:, -1:] - g)**2 / (h[:, -1:] - h + 1) - g[:, -1:]**2 / (h[:, -1:] + 1)
                    top = gain[:, :-1].argmax(1) if width > 1 else np.zeros(n, int)
                    better = np.flatnonzero(gain[np.arange(n), top] > best) if width > 1 else []
                    best[better], feature[better], cut[better] = gain[better, top[better]], f, edges[top[better]]
                splits.append((feature, cut))
                node, n = 2 * node + (x[np.arange(len(y)), feature[node]] > cut[node]), 2 * n
            leaves = rate * np.bincount(node, slope, n) / (np.bincount(node, curve, n) + 1)
            self.trees.append((splits, leaves))
            score += leaves[node]

    def score(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for splits, leaves in self.trees:
            node = np.zeros(len(x), int)
            for feature, cut in splits:
                node = 2 * node + (x[rows, feature[node]] > cut[node])
            total += leaves[node]
        return 1 / (1 + np.exp(-total))


class Finder:
    """The strict rules and, if any proposals were seen, the trees."""

    def __init__(self, texts: Iterable[str] = (), precision: float = PRECISION, formats: Counter[tuple[float, ...]] | None = None):
        """``formats`` are counts of :func:`count_formats` to use instead of ``texts``."""
        formats = count_formats(texts) if formats is None else formats
        self.trees, self.least = None, np.full(len(KINDS), np.inf)
        if sum(n for (_, right, *_), n in formats.items() if right == 1) >= 20:
            rows = sorted(formats)
            weight, table = np.array([formats[r] for r in rows], float), np.array(rows)
            seen, y, known, x = table[:, 0] == 1, table[:, 1] == 1, table[:, 1] >= 0, table[:, 2:]
            if not seen.any():
                return
            self.trees = Trees(x[seen], y[seen].astype(float), weight[seen])
            score = self.trees.score(x)
            for k in range(len(KINDS)):
                own = ~seen & known & (x[:, 0] == k)
                if not (own & y).any():
                    continue
                half = np.average(score[own & y], weights=weight[own & y]) / 2
                order = np.flatnonzero(own)[np.argsort(-score[own], kind="stable")]
                share = np.cumsum(y[order] * weight[order]) / np.cumsum(weight[order])
                ends = np.append(np.diff(score[order]) != 0, True)
                if (good := np.flatnonzero((share >= precision) & ends)).size:
                    self.least[k] = max(score[order][good[-1]], half) if good[-1] + 1 < len(order) else half

    def find(self, text: str) -> tuple[list[Span], list[Span]]:
        """Strict spans, and those that the trees add outside of them."""
        sure = strict_spans(text)
        if self.trees is None or not (seen := proposals(text)):
            return sure, []
        values = np.array([v for _, v in seen], float)
        score, more = self.trees.score(values), []
        for i in np.argsort(-score, kind="stable"):
            (kind, start, end) = seen[i][0]
            if score[i] >= self.least[KINDS.index(kind)] and not any(s < end and start < e for _, s, e in sure + more):
                more.append(seen[i][0])
        return sure, more


def listed(spans: list[Span]) -> str:
    """``kind:start:end`` by kind and start, joined with commas."""
    return ",".join(f"{k}:{s}:{e}" for k, s, e in sorted(spans, key=lambda x: (KINDS.index(x[0]), *x[1:])))


def fitted_finder(docs: DataFrame, held_formats: int = HELD_FORMATS) -> Finder:
    """A finder fitted on the proposals of all documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passed_on = lambda: pa.record_batch([pa.array(map(list, seen), pa.list_(pa.float64())), pa.array(seen.values(), pa.int64())], ["format", "n"])
        seen = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(count_formats([text.as_py()]))
                if len(seen) >= held_formats:
                    yield passed_on()
                    seen = Counter()
        yield passed_on()

    texts = docs.select("text").where(F.col("text").rlike(_MAY_PROPOSE))
    rows = texts.mapInArrow(run, "format array<double>, n long").groupBy("format").agg(F.sum("n").alias("n")).toArrow()
    return Finder(formats=Counter(dict(zip(map(tuple, rows.column(0).to_pylist()), rows.column(1).to_pylist()))))


def find_personal_data(docs: DataFrame, finder: Finder) -> DataFrame:
    """Per document (``doc_id``, ``text``): how many strict spans of each kind,
    a SHA-256 of their list, and all spans. Null texts are empty."""
    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                sure, more = finder.find(text.as_py() or "")
                rows.append((doc, *(sum(k == kind for k, *_ in sure) for kind in KINDS), hashlib.sha256(listed(sure).encode()).hexdigest(), listed(sure + more)))
            yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 7, [pa.int64()] * 5 + [pa.string()] * 2)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ", ".join(f"{n} long" for n in names[:5]) + ", base_sha256 string, spans string")


def redacted(finder: Finder) -> Callable[[str], str]:
    """A function that replaces every span of a text with its kind, as in <EMAIL>."""
    def run(text: str) -> str:
        end, parts = 0, []
        for kind, start, stop in sorted(sum(finder.find(text), []), key=lambda x: x[1:]):
            if start >= end:
                parts += [text[end:start], f"<{kind.upper()}>"]
            end = max(end, stop)
        return "".join([*parts, text[end:]])
    return run


def redact(docs: DataFrame, finder: Finder) -> DataFrame:
    """The documents with personal data in ``text`` replaced by its kind; other
    columns and null texts stay."""
    clean = redacted(finder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            at = batch.schema.get_field_index("text")
            texts = pa.array([None if (t := x.as_py()) is None else clean(t) for x in batch.column(at)], batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays([texts if i == at else c for i, c in enumerate(batch.columns)], schema=batch.schema)

    return docs.mapInArrow(run, docs.schema)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = read(spark, tables_dir, "documents")
    return find_personal_data(docs, fitted_finder(docs))
