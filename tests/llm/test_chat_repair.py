import hashlib
import random
from functools import cache

from skyfold.llm.chat_repair import audit, repair, solve

GRAMMAR = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}


def cheapest(signature):
    """All ways to repair a signature, tried one by one."""
    @cache
    def best(i, state, insertions=0):
        ways = [(0, "")] if i == len(signature) and state in (0, 3) else []

        def way(cost, edit, rest):
            if rest:
                ways.append((cost + rest[0], edit + rest[1]))
        for role in "ua":
            then = GRAMMAR.get((state, role))
            if then and insertions < 3:
                way(3, "I", best(i, then, insertions + 1))
            if then and i < len(signature) and signature[i] != "-":
                way(6 if signature[i].isupper() else 3, "R", best(i + 1, then))
        if i < len(signature):
            way(4, "D", best(i + 1, state))
            then = GRAMMAR.get((state, signature[i].lower()))
            if then:
                way(3 if signature[i].isupper() else 0, "K", best(i + 1, then))
        return min(ways, default=None)
    return best(0, 0)


def test_repairs_equal_those_of_a_full_search():
    rng = random.Random(1)
    signatures = sorted("".join(rng.choices("suaxSUAX-", k=rng.randrange(9))) for _ in range(3000))
    assert list(solve(iter(signatures))) == [cheapest(s[::-1]) for s in signatures]


def plain_audit(rows):
    """One conversation, row by row."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    turns = {t for t, *_ in rows if t is not None}
    counts, seen, signature = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), ""
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        sign = role[0] if role[0] in "sua" else "x"
        signature += "-" if fault in ("blank", "duplicate") else sign.upper() if fault else sign
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, edits = cheapest(signature)
    left, out, state = iter(rows), [], 0
    for edit in edits:
        _, role, text = next(left) if edit != "I" else (0, "", "")
        if edit == "D":
            continue
        role = role if edit == "K" else "assistant" if state == 2 else "user"
        state = GRAMMAR[state, role[0]]
        out.append(f"{role}:{text}")
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *counts.values(), illegal, cost, edits,
            hashlib.sha256("\n".join(out).encode()).hexdigest())


def test_conversations_made_up_of_faults(spark):
    rng, rows = random.Random(3), []
    texts = ["Yes.", "No!", "what", "Why? \n", " ", "", "ok.", "Größe?", "x" * 3000]  # made up for the test
    for conversation in range(250):
        for _ in range(rng.randrange(1, 9)):
            rows.append((conversation, rng.choice([None, 1, 2, 3, 7, 9]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None]), rng.choice([*texts, None])))
    rows += [(300, i, "user" if i % 2 else "assistant", f"{i}.") for i in range(5000)]
    df = spark.createDataFrame([(*r, "clash") for r in [*rows, (None, 1, "user", "a.")]], "conv_id long, turn long, role string, text string, audit string")
    ids = spark.range(302).withColumnRenamed("id", "conv_id")
    got = {r.conv_id: tuple(r)[1:] for r in audit(df.repartition(5), ids).collect()}
    assert len(got) == 302 and got[301] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    for conversation in range(250):
        own = [(t, role if role is not None else " ", text if text is not None else " ") for c, t, role, text in rows if c == conversation]
        assert got[conversation] == plain_audit(own), own
    assert got[300][5:7] == (6, "I" + "K" * 5000 + "I")


def test_no_rows(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    found, messages = repair(empty)
    assert found.count() == messages.count() == audit(empty, empty).count() == 0
