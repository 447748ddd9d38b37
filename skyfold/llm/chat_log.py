"""Chats rebuilt from event logs and rendered for training.

A log holds what happened to each message, in order: streamed pieces of text,
edits and regenerations. The log is partitioned by conversation and message,
sorted by sequence number, and folded into each message's last state. Messages
are then rendered with a template that marks turns; control strings inside
texts are escaped so that the original can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The template: a turn is START, role, line break, text, END, line break.
START, END = "<|im_start|>", "<|im_end|>"
#: The role whose texts a model is trained on.
TRAINED = "assistant"

_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + r"\n", re.S)


def escape(text: Column) -> Column:
    """Put a backslash into everything that could read as a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted events in, the last state of each message out."""
    key, role, pieces = None, "", []

    def row():
        return pa.record_batch([pa.array([x], t) for x, t in zip((*key, role, "".join(pieces)), (pa.int64(), pa.int64(), pa.string(), pa.string()))],
                               ["conv_id", "message", "role", "text"])

    for batch in batches:
        done = []
        for conversation, message, kind, name, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "message", "kind", "role", "text"))):
            if (conversation, message) != key:
                if key is not None:
                    done.append(row())
                key, role, pieces = (conversation, message), "", []
            role = role if name is None else name
            if kind in ("edit", "regenerate"):
                pieces = []
            if kind in ("delta", "edit") and text:
                pieces.append(text)
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if key is not None:
        yield row()


def reconstruct(events: DataFrame) -> DataFrame:
    """Final messages (``conv_id``, ``message``, ``role``, ``text``) of a log of
    ``conv_id``, ``message`` (its place in the conversation), ``seq``, ``kind``,
    ``role``, ``text``.

    ``delta`` adds text, ``edit`` replaces all of it, ``regenerate`` clears it
    for what is streamed next; other kinds change nothing. Null texts are empty,
    the last role given counts, and repeated rows of one ``seq`` count once.
    """
    columns = ("conv_id", "message", "seq", "kind", "role", "text")
    once = events.select(*columns).dropDuplicates(["conv_id", "message", "seq"])
    return (once.repartition("conv_id", "message").sortWithinPartitions("conv_id", "message", "seq")
            .mapInArrow(_fold, "conv_id long, message long, role string, text string"))


def render(messages: DataFrame) -> DataFrame:
    """Add ``formatted``, the turn in the template, and ``trained``, whether its
    text is under the loss mask. A conversation's training text is its turns'
    ``formatted`` in the order of ``message``. Line breaks in roles are dropped.
    """
    role = escape(F.regexp_replace(F.coalesce("role", F.lit("")), "\n", ""))
    turn = F.concat(F.lit(START), role, F.lit("\n"), escape(F.coalesce("text", F.lit(""))), F.lit(END + "\n"))
    return messages.withColumn("formatted", turn).withColumn("trained", F.coalesce(F.col("role") == TRAINED, F.lit(False)))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted text."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    key, state = None, None

    def row():
        turns, all_text, chars, loss, size = state
        return key, turns, all_text.hexdigest(), chars, loss.hexdigest(), size

    for batch in batches:
        done = []
        for conversation, formatted in zip(batch.column("conv_id").to_pylist(), batch.column("formatted").to_pylist()):
            if state is None or conversation != key:
                if state:
                    done.append(row())
                key, state = conversation, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            state[4] += len(formatted)
            for role, text in read_turns(formatted):
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                if role == TRAINED:
                    state[2] += len(text)
                    state[3].update(text.encode())
        yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*done) if done else [[]] * 6, types)], names)
    if state:
        yield pa.record_batch([pa.array([x], t) for x, t in zip(row(), types)], names)


def digest(rendered: DataFrame) -> DataFrame:
    """Per conversation, what reading its formatted text back gives: turns and
    their SHA-256, length and SHA-256 of the text under the loss mask, and the
    length of the whole. Turns stream through, so no conversation is held whole.
    """
    return (rendered.select("conv_id", "message", "formatted").repartition("conv_id").sortWithinPartitions("conv_id", "message")
            .mapInArrow(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
