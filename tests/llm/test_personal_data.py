import random
import re

import numpy as np
import pytest

from skyfold.llm.personal_data import Finder, Trees, find_personal_data, fitted_finder, listed, luhn, redact, strict_spans


def plain_spans(text):
    """The rules as single patterns."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15))
    return [(k, *m.span()) for k, p, ok in rules for m in re.finditer(p, text) if ok(m[0])]


def test_strict_spans_equal_the_patterns():
    rng = random.Random(4)
    # Personal data made up for the test.
    parts = ["a.b@c.de", "@", "x@y", ".", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (017) 555-7713", "+", "é", " ", "12", "-", "(", "a@b.c@d.e", "0001.2.3.4.5"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 9)))
        assert strict_spans(text) == plain_spans(text), text
    assert strict_spans("1" * 100_000 + "a" * 100_000) == []
    assert strict_spans("0" * 5000 + "1.1.1.1") == [("ip", 0, 5007)]


def test_trees_learn_a_rule():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(2000, 4))
    y = ((x[:, 0] > 0.3) ^ (x[:, 2] > 0)).astype(float)
    assert ((Trees(x[:1000], y[:1000]).score(x[1000:]) > 0.5) == y[1000:]).mean() > 0.95


def test_trees_add_alike_numbers_and_leave_others(spark):
    rng = random.Random(5)
    phone = lambda: f"({rng.randrange(100, 999)}) {rng.randrange(100, 999)}-{rng.randrange(1000, 9999)}"  # made-up numbers
    texts = [f"reach us on +1 {phone()} or see item {rng.randrange(10**8, 10**9)} today" for _ in range(300)]
    finder = Finder(texts)
    text = f"call {phone()} about item 123456789"
    sure, more = finder.find(text)
    assert not sure and [text[s:e] for _, s, e in more] == [text[5:19]]
    rows = [(1, text, "x"), (2, None, "y"), (3, "", None), (4, "mail a@b.co", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in find_personal_data(docs, finder).collect()}
    assert found[1].spans == listed(more) and found[1].n_phone == 0 and found[4].n_email == 1 and found[2].spans == ""
    assert {r.doc_id: (r.text, r.spans) for r in redact(docs, finder).collect()} == {
        1: ("call <PHONE> about item 123456789", "x"), 2: (None, "y"), 3: ("", None), 4: ("mail <EMAIL>", "z")}


@pytest.mark.parametrize("bare", [0, 2, 20, 50])
def test_numbers_without_prefix_are_found_however_many_there_are(bare):
    rng = random.Random(bare)
    phone = lambda: f"({rng.randrange(100, 999)}) {rng.randrange(100, 999)}-{rng.randrange(1000, 9999)}"  # made-up numbers
    texts = [f"reach us on {'' if rng.randrange(100) < bare else '+1 '}{phone()} or see item {rng.randrange(10**8, 10**9)} today" for _ in range(2000)]
    finder, found = Finder(texts), 0
    for _ in range(200):
        text = f"reach us on {phone()} or see item {rng.randrange(10**8, 10**9)} today"
        spans = [text[s:e] for _, s, e in finder.find(text)[1]]
        assert spans in ([], [text[12:26]])
        found += len(spans)
    assert found >= 190


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_personal_data(docs, fitted_finder(docs)).count() == redact(docs, fitted_finder(docs)).count() == 0


def test_rare_kinds_reach_the_trees(spark):
    rng = random.Random(9)
    phone = lambda: f"({rng.randrange(100, 999)}) {rng.randrange(100, 999)}-{rng.randrange(1000, 9999)}"  # made-up numbers
    rows = [(i, f"reach us on +1 {phone()} today" if i % 200 == 0 else f"see item {rng.randrange(10**8, 10**9)} today" if i % 3 else "nothing here") for i in range(20_000)]
    finder = fitted_finder(spark.createDataFrame([*rows, (None, "a"), (1, None)], "doc_id long, text string"), 1500)
    text = f"call {phone()} about item 123456789"
    assert [text[s:e] for _, s, e in finder.find(text)[1]] == [text[5:19]]


def test_all_documents_count(spark):
    rng = random.Random(12)
    phone = lambda: f"({rng.randrange(100, 999)}) {rng.randrange(100, 999)}-{rng.randrange(1000, 9999)}"  # made-up numbers
    texts = [f"reach us on {'+1 ' if rng.randrange(3) else ''}{phone()} or see item {rng.randrange(10**6, 10**rng.randrange(7, 12))} today" for _ in range(9000)]
    found, want = fitted_finder(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")), Finder(texts)
    assert found.trees.start == want.trees.start and list(found.least) == list(want.least)
