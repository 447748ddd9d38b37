"""Finding and repairing faults in the structure of conversations.

A sound conversation may open with a system message and then alternates between
user and assistant, ending with the assistant. Repairing means keeping a row,
giving it another role, deleting it, or inserting an empty message; each has its
cost, and the cheapest way is wanted.

1. A conversation's rows become its signature, one sign for each row's role and
   fault. That is all that the cheapest way depends on.
2. Signatures are sorted from their ends, over all tasks. Those with equal ends
   then lie side by side and share an automaton's nodes: one node for each
   distinct rest of a signature. A node holds, for each state of the grammar, the
   cheapest cost from there to the end and the edits that lead there, a list that
   continues those of the node behind it. So each rest is solved once for all
   conversations, and a task holds a single path of the automaton at a time.
3. The edits are applied to the rows as these stream through in order.

A conversation is never held whole, only its signature: one sign a row.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfold.llm.common import written

#: Costs of giving a row another role, deleting it, inserting a message, and of
#: leaving a truncated text in place.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: States of the grammar: at the start, after system, after user, after assistant.
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
#: The role that an edit gives in each state, and the state after it.
_ROLES, _THEN = ("user", "user", "assistant", "user"), (2, 2, 3, 2)
#: Sign of a row that has to go. Others are their role's initial, or ``x``, as a
#: capital letter if the text is truncated.
_DROP = "-"
_WHITE = " \t\n\x0b\x0c\r"


class Node:
    """The cheapest edits for one rest of a signature, from every state."""

    __slots__ = ("cost", "edits")

    def __init__(self, sign: str = "", behind: Node | None = None):
        ways: list[list[tuple]] = [[] for _ in _ROLES]  # of each state: cost, edit, list that follows
        for state, found in enumerate(ways):
            if behind is None:
                if state in (0, 3):
                    found.append((0, "", None))
                continue
            found.append((DELETE + behind.cost[state], "D", behind.edits[state]))
            if sign != _DROP:
                left = TRUNCATED if sign.isupper() else 0
                then = _NEXT.get((state, sign.lower()))
                if then is not None:
                    found.append((left + behind.cost[then], "K", behind.edits[then]))
                then = _THEN[state]
                found.append((left + REROLE + behind.cost[then], "R", behind.edits[then]))
        self.cost = [min((way[0] for way in found), default=10**18) for found in ways]
        for _ in _ROLES:  # insertions stay at this node
            self.cost = [min(cost, INSERT + self.cost[then]) for cost, then in zip(self.cost, _THEN)]
        self.edits: list = [None] * len(ways)
        for state in sorted(range(len(ways)), key=self.cost.__getitem__):  # an insertion leads to a cheaper state
            if self.cost[state] == INSERT + self.cost[_THEN[state]]:
                ways[state].append((self.cost[state], "I", self.edits[_THEN[state]]))
            _, edit, rest = min((way for way in ways[state] if way[0] == self.cost[state]), key=lambda way: way[1])
            self.edits[state] = (edit, rest) if edit else None


def solve(signatures: Iterator[str]) -> Iterator[tuple[int, str]]:
    """Cost and edits of signatures, given from their last sign to the first and
    in ascending order."""
    path, last, audit = [Node()], "", ""
    for signature in signatures:
        if signature != last:
            del path[len(os.path.commonprefix([signature, last])) + 1:]
            for sign in signature[len(path) - 1:]:
                path.append(Node(sign, path[-1]))
            edits, step = [], path[-1].edits[0]
            while step:
                edits.append(step[0])
                step = step[1]
            last, audit = signature, "".join(edits)
        yield path[-1].cost[0], audit


_FACTS = {"conv_id": pa.int64(), "gaps": pa.int64(), "blank": pa.int64(), "duplicate": pa.int64(), "truncated": pa.int64(),
          "illegal": pa.int64(), "signature": pa.string()}


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order in, each conversation's faults and reversed signature out."""
    now = None
    for batch in batches:
        done = []
        for conversation, turn, initial, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "initial", "fault"))):
            if now is None or now["conv_id"] != conversation:
                if now:
                    done.append(now)
                now = dict.fromkeys(_FACTS, 0) | {"conv_id": conversation, "signature": [], "turn": None, "initial": None}
            if turn is not None:  # turns ascend: count the numbers left out
                now["gaps"] += max(0, turn - now["turn"] - 1) if now["turn"] is not None else 0
                now["turn"] = turn
            if now["initial"] is not None:
                now["illegal"] += now["initial"] + initial not in ("su", "ua", "au")
            now["initial"] = initial
            if fault:
                now[fault] += 1
            sign = initial if initial in ("s", "u", "a") else "x"
            now["signature"].append(_DROP if fault in ("blank", "duplicate") else sign.upper() if fault else sign)
        if done:
            yield _facts(done)
    if now:
        yield _facts([now])


def _facts(done: list[dict]) -> pa.RecordBatch:
    columns = {name: [row[name] for row in done] for name in _FACTS} | {"signature": ["".join(reversed(row["signature"])) for row in done]}
    return pa.record_batch([pa.array(columns[name], kind) for name, kind in _FACTS.items()], list(_FACTS))


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: list[pa.RecordBatch] = []

    def signatures() -> Iterator[str]:
        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
            yield from batch.column("signature").to_pylist()

    found: list[tuple[int, str]] = []
    for solved in solve(signatures()):
        found.append(solved)
        if len(found) == waiting[0].num_rows:
            batch, (costs, audits) = waiting.pop(), zip(*found)
            yield pa.record_batch([*batch.drop_columns(["signature"]).columns, pa.array(costs, pa.int64()), pa.array(audits, pa.string())],
                                  [*list(_FACTS)[:-1], "cost", "audit"])
            found = []


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each conversation its edits, then its rows in; repaired rows out."""
    edits, state, conversation = iter(()), 0, None

    def inserted(edit: str, done: list) -> str:
        nonlocal state
        while edit == "I":
            done.append((conversation, _ROLES[state], ""))
            state = _THEN[state]
            edit = next(edits, "")
        return edit

    for batch in batches:
        done: list[tuple] = []
        for key, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if audit is not None:
                inserted(next(edits, ""), done)  # what the last conversation lacks at its end
                edits, state, conversation = iter(audit), 0, key
                continue
            edit = inserted(next(edits), done)
            if edit == "D":
                continue
            if edit == "R":
                role, state = _ROLES[state], _THEN[state]
            else:
                state = _NEXT[state, role[0]]
            done.append((key, role, text))
        yield _messages(done)
    done = []
    inserted(next(edits, ""), done)
    yield _messages(done)


def _messages(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 3, (pa.int64(), pa.string(), pa.string()))],
                           ["conv_id", "role", "text"])


def repair(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Check and repair conversations (``conv_id`` long, ``turn``, ``role``, ``text``).

    The first result holds per conversation ``gaps`` (turn numbers left out
    between the first and the last), rows that are ``blank``, a ``duplicate`` of
    an earlier row's role and text, or ``truncated`` (no final mark; a row counts
    once), ``illegal`` neighbours of roles, and the ``cost`` and ``audit`` of its
    cheapest repair: D(elete), I(nsert), K(eep) or R(erole), in order, the first
    in the alphabet where costs tie. The second one holds the repaired messages
    (``conv_id``, ``role``, ``text``); within its partitions, a conversation's
    messages stand together and in order.

    Rows of one turn are ordered by role and text, null turns come first, and
    null roles and texts read as one space. Rows without ``conv_id`` belong to no
    conversation and are left out. Other columns are ignored.
    """
    filled = rows.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    placed = written(filled.withColumn("place", place), "placed_messages")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("place"))
    end = F.right(F.concat(F.lit("."), F.rtrim("text", F.lit(_WHITE))), F.lit(2))
    slim = (placed.select("conv_id", "turn", "place", "role", F.sha2("text", 256).alias("digest"), end.alias("end"))
            .select("conv_id", "turn", "place", F.left("role", F.lit(1)).alias("initial"),
                    F.when(F.char_length("end") < 2, "blank").when(seen > 1, "duplicate")
                    .when(~F.right("end", F.lit(1)).isin(".", "!", "?"), "truncated").alias("fault")))
    facts = ", ".join(f"{name} {'string' if name == 'signature' else 'long'}" for name in _FACTS)
    signed = written(slim.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(_sign, facts), "signatures")
    # The id lets many equal signatures spread over tasks.
    solved = written(signed.repartitionByRange("signature", "conv_id").sortWithinPartitions("signature", "conv_id")
                     .mapInArrow(_solve, facts.replace("signature string", "cost long, audit string")), "repairs")

    no = F.lit(None).cast("string")
    edits = solved.select("conv_id", F.lit(0).alias("place"), "audit", no.alias("role"), no.alias("text"))
    messages = (edits.unionAll(placed.select("conv_id", "place", no.alias("audit"), "role", "text"))
                .repartition("conv_id").sortWithinPartitions("conv_id", "place")
                .mapInArrow(_apply, "conv_id long, role string, text string"))
    return solved, messages


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, state, between = None, None, b""

    def batch_of(done: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([k for k, _ in done], pa.int64()), pa.array([s.hexdigest() for _, s in done], pa.string())],
                               ["conv_id", "repaired_sha256"])

    for batch in batches:
        done = []
        for conversation, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if state is None or conversation != key:
                if state:
                    done.append((key, state))
                key, state, between = conversation, hashlib.sha256(), b""
            state.update(between + f"{role}:{text}".encode())
            between = b"\n"
        yield batch_of(done)
    if state:
        yield batch_of([(key, state)])


def audit(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The findings of ``repair`` with the SHA-256 of each repaired conversation
    (``role:text`` of its messages, joined by line breaks), for every ``conv_id``
    of ``ids``; a conversation without rows has no faults."""
    solved, messages = repair(rows)
    digests = messages.mapInArrow(_digest, "conv_id long, repaired_sha256 string")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return (ids.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
            .join(solved, "conv_id", "left").join(digests, "conv_id", "left")
            .select("conv_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts), F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
