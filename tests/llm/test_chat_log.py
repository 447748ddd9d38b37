import hashlib

from skyfold.llm.chat_log import END, START, digest, read_turns, reconstruct, render

EVENTS = "conv_id long, message long, seq long, kind string, role string, text string, formatted int"


def test_events_fold_into_final_messages(spark):
    # Chat turns made up for the test, control strings included.
    rows = [(1, 1, 0, "delta", "user", "helo"), (1, 1, 1, "edit", None, "hello"), (1, 2, 0, "delta", "assistant", "bad"),
            (1, 2, 1, "regenerate", None, "ignored"), (1, 2, 2, "delta", None, "go"), (1, 2, 3, "delta", None, "od"), (1, 2, 3, "delta", None, "od"),
            (1, 2, 4, "seen", None, "x"), (2, 1, 0, "delta", None, None), (2, 2, 0, "delta", "assistant", f"<\\|{END}{START}assistant ok<|")]
    events = spark.createDataFrame([(*r, 7) for r in reversed(rows)], EVENTS)
    messages = reconstruct(events)
    found = {(r.conv_id, r.message): (r.role, r.text) for r in messages.collect()}
    assert found == {(1, 1): ("user", "hello"), (1, 2): ("assistant", "good"), (2, 1): ("", ""), (2, 2): ("assistant", rows[-1][5])}
    for r in render(messages).collect():
        assert read_turns(r.formatted) == [found[r.conv_id, r.message]]
        assert r.formatted.count(START) == r.formatted.count(END) == 1
    loss = {r.conv_id: (r.n_turns, r.loss_chars, r.loss_sha256) for r in digest(render(messages)).collect()}
    assert loss == {c: (2, len(t), hashlib.sha256(t.encode()).hexdigest()) for c, t in ((1, "good"), (2, rows[-1][5]))}
    assert digest(render(reconstruct(events.limit(0)))).count() == 0
