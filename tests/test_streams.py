"""Streams over several files: results equal the batch form, state carries
across micro-batches, and a restart from the checkpoint repeats nothing."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from skyfold.streaming import costs as cost_stream
from skyfold.streaming import health, relay
from skyfold.sources.tables import read_table

from .builders import cost_line, table, ts
from .conftest import tables


def append_file(spark, folder, name, rows):
    table(spark, name, rows).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def probe(i, ok, target="10.0.0.1:80", minute=None):
    minute = i if minute is None else minute
    return (i, target, ts("2026-03-01T00:00:00") + dt.timedelta(minutes=minute), 200 if ok else 503, 0.1)


def test_health_changes_across_batches_and_restart(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    pattern = [True, True, False, False, True, False, False, False]
    rows = [probe(i + 1, ok) for i, ok in enumerate(pattern)]
    append_file(spark, src, "probes", rows[:3])
    append_file(spark, src, "probes", rows[3:6] + [rows[1]])
    append_file(spark, src, "probes", rows[6:])
    got = health.target_health_stream(spark, src, output_dir=out, max_files_per_trigger=1)
    assert sorted((r.probe_id, r.state) for r in got.collect()) == [(2, "healthy"), (8, "unhealthy")]
    batch = health.health_transitions(read_table(spark, src, "probes").dropDuplicates(["probe_id"]))
    assert sorted(batch.collect()) == sorted(got.collect())
    append_file(spark, src, "probes", [probe(9, True), probe(10, True)])
    again = health.target_health_stream(spark, src, output_dir=out, max_files_per_trigger=1)
    assert sorted((r.probe_id, r.state) for r in again.collect()) == [(2, "healthy"), (8, "unhealthy"), (10, "healthy")]


def test_slow_success_is_a_failure(spark, tmp_path):
    src = str(tmp_path / "in")
    rows = [(1, "t", ts("2026-03-01T00:00:00"), 200, 5.0), (2, "t", ts("2026-03-01T00:01:00"), 200, 5.0),
            (3, "t", ts("2026-03-01T00:02:00"), 200, 5.2), (4, "t", ts("2026-03-01T00:03:00"), None, None),
            (5, "t", ts("2026-03-01T00:04:00"), 200, 7.0)]
    append_file(spark, src, "probes", rows)
    got = health.target_health_stream(spark, src)
    assert sorted((r.probe_id, r.state) for r in got.collect()) == [(2, "healthy"), (5, "unhealthy")]


def test_cost_stream_counts_current_versions_once(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    append_file(spark, src, "cost_lines", [cost_line(1, "A", "db", "2025-11-03", 10, billed="2025-11-04T00:00:00"),
                                           cost_line(2, "A", "db", "2025-11-05", 5, billed="2025-11-06T00:00:00")])
    append_file(spark, src, "cost_lines", [cost_line(1, "A", "db", "2025-12-03", 7, billed="2025-12-10T00:00:00"),
                                           cost_line(2, "A", "db", "2025-11-05", 5, billed="2025-11-06T00:00:00")])
    append_file(spark, src, "cost_lines", [cost_line(1, "A", "db", "2025-11-03", 100, billed="2025-11-03T12:00:00")])
    got = cost_stream.cost_lines_stream_monthly(spark, src, output_dir=out, max_files_per_trigger=1)
    cells = {(r.month, r.service): (r.unblended_cost, r.lines) for r in got.collect()}
    assert cells == {("2025-11", "db"): (Decimal("5.0000000000"), 1), ("2025-12", "db"): (Decimal("7.0000000000"), 1)}
    append_file(spark, src, "cost_lines", [cost_line(3, "A", "db", "2025-12-20", 1, billed="2025-12-21T00:00:00")])
    again = cost_stream.cost_lines_stream_monthly(spark, src, output_dir=out, max_files_per_trigger=1)
    cells = {(r.month, r.service): (r.unblended_cost, r.lines) for r in again.collect()}
    assert cells[("2025-12", "db")] == (Decimal("8.0000000000"), 2)
    assert cells[("2025-11", "db")] == (Decimal("5.0000000000"), 1)


def expected_payload(body, socket_id, ts_value):
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return None
    if not isinstance(doc, dict):
        return None
    doc.update(socketId=socket_id, environment="dev",
               timestamp=ts_value.strftime("%Y-%m-%dT%H:%M:%S.") + f"{ts_value.microsecond // 1000:03d}Z")
    return doc


def test_relay_payloads_match_plain_json(spark):
    folder = tables("odd")
    got = {r.event_id: r for r in relay.message_relay_stream(spark, folder).collect()}
    events = (read_table(spark, folder, "socket_events").where(F.col("kind") == "message")
              .dropDuplicates(["event_id"]).collect())
    accepted = 0
    for e in events:
        want = expected_payload(e.body, e.socket_id, e.ts)
        if want is None:
            assert e.event_id not in got
            continue
        accepted += 1
        row = got[e.event_id]
        assert json.loads(row.payload) == want
        assert row.queue == "/queue/" + (e.queue if e.queue else "websocket")
    assert accepted == len(got) > 0


def test_relay_restart_repeats_nothing(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    rows = [(i, "s1", ts("2026-03-01T00:00:00") + dt.timedelta(seconds=i), "message", "websocket", None,
             json.dumps({"n": i, "socketId": "fake"}), None) for i in range(1, 5)]
    append_file(spark, src, "socket_events", rows[:2])
    first = relay.message_relay_stream(spark, src, output_dir=out).collect()
    append_file(spark, src, "socket_events", rows[1:])
    second = relay.message_relay_stream(spark, src, output_dir=out).collect()
    assert len(first) == 2 and sorted(r.event_id for r in second) == [1, 2, 3, 4]
    assert all(json.loads(r.payload)["socketId"] == "s1" for r in second)
    assert all(isinstance(json.loads(r.payload)["n"], int) for r in second)


def test_chat_user_falls_back_to_anonymous(spark):
    # Made-up chat bodies for the test.
    rows = [(1, "s", ts("2026-03-01T00:00:00"), "message", "websocket", None, '{"text":"hi","user":""}', None),
            (2, "s", ts("2026-03-01T00:00:01"), "message", "websocket", None, '{"text":5,"user":" bo "}', None),
            (3, "s", ts("2026-03-01T00:00:02"), "message", "websocket", None, '{"user":7}', None),
            (4, "s", ts("2026-03-01T00:00:03"), "message", "websocket", None, '"just text"', None)]
    got = {r.event_id: (r.text, r.user) for r in relay.chat_records(table(spark, "socket_events", rows)).collect()}
    assert got == {1: ("hi", "Anonymous"), 2: ("5", " bo "), 3: (None, "Anonymous")}


def test_build_notifications_one_per_started_job(spark):
    from skyfold.operators.rules import ci_build_dispatch
    from skyfold.streaming.notifications import build_notifications
    folder = tables("odd")
    sent = build_notifications(spark, folder).collect()
    events = read_table(spark, folder, "ci_events").dropDuplicates(["event_id"])
    started = {(r.event_id, r.job) for r in ci_build_dispatch(events).collect()}
    assert {(r.event_id, r.job) for r in sent} == started and len(sent) == len(started)
    for r in sent:
        body = json.loads(r.body)
        assert body["type"] == "notification" and body["from"] == "build-bot" and body["text"].startswith(r.job)
        assert r.destination == "/queue/build-notifications" and r.headers == {"persistent": "true"}


def test_webhook_filter_runs_on_a_stream(spark, tmp_path):
    from skyfold.operators.rules import filter_webhook_events
    from skyfold.sources.tables import read_table_stream
    from skyfold.streaming.runner import dedupe, run_to_files
    folder = tables("odd")
    stream = dedupe(read_table_stream(spark, folder, "ci_events"), "event_id")
    out = filter_webhook_events(stream).select("event_id", "repository", "group")
    run_to_files(out, str(tmp_path / "kept"), str(tmp_path / "ck"))
    got = sorted(map(tuple, spark.read.parquet(str(tmp_path / "kept")).collect()))
    batch = filter_webhook_events(read_table(spark, folder, "ci_events").dropDuplicates(["event_id"]))
    assert got == sorted(map(tuple, batch.select("event_id", "repository", "group").collect()))


def test_late_probe_counts_at_its_own_time(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    append_file(spark, src, "probes", [probe(1, False, minute=1), probe(2, False, minute=2), probe(4, True, minute=4), probe(5, True, minute=5)])
    first = health.target_health_stream(spark, src, output_dir=out)
    assert [(r.probe_id, r.state) for r in first.collect()] == [(5, "healthy")]
    append_file(spark, src, "probes", [probe(3, False, minute=3), probe(5, True, minute=5)])     # one late, one a copy
    got = health.target_health_stream(spark, src, output_dir=out)
    assert sorted((r.probe_id, r.state) for r in got.collect()) == [(3, "unhealthy"), (5, "healthy")]


def test_runs_continue_across_days(spark):
    day = 24 * 60
    outcomes = [(1, True, 0), (2, True, day), (3, False, day + 1), (4, False, 2 * day), (5, False, 4 * day), (6, False, 4 * day + 1)]
    got = health.health_transitions(table(spark, "probes", [probe(i, ok, minute=m) for i, ok, m in outcomes]))
    assert sorted((r.probe_id, r.state) for r in got.collect()) == [(2, "healthy"), (5, "unhealthy")]


def test_late_message_that_is_no_copy_is_relayed(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    # Made-up chat bodies for the test.
    rows = [(i, "s1", ts(day), "message", "websocket", None, '{"n":1}', None)
            for i, day in ((1, "2026-03-09T00:00:00"), (2, "2026-03-10T00:00:00"), (3, "2026-01-01T00:00:00"))]
    for row in rows:
        append_file(spark, src, "socket_events", [row])
    got = relay.message_relay_stream(spark, src, output_dir=out, max_files_per_trigger=1)
    assert sorted(r.event_id for r in got.collect()) == [1, 2, 3]


def test_repeated_member_keeps_last_value(spark):
    # Made-up chat bodies for the test.
    rows = [(1, "s", ts("2026-03-01T00:00:00"), "message", "websocket", None, '{"n":1,"n":2,"socketId":"x"}', None)]
    got = relay.enrich_messages(table(spark, "socket_events", rows)).collect()
    assert json.loads(got[0].payload) == {"n": 2, "socketId": "s", "environment": "dev",
                                          "timestamp": "2026-03-01T00:00:00.000Z"}


def test_copies_are_found_in_later_batches_without_stream_state(spark, tmp_path):
    import os
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    # Made-up chat bodies for the test.
    row = lambda i, day: (i, "s1", ts(day), "message", "websocket", None, '{"n":1}', None)
    for rows in ([row(1, "2026-03-01T00:00:00"), row(1, "2026-03-01T00:00:00")], [row(2, "2026-03-02T00:00:00")],
                 [row(1, "2026-03-01T00:00:00"), row(3, "2026-03-01T05:00:00")]):
        append_file(spark, src, "socket_events", rows)
    got = relay.consume_messages(spark, src, output_dir=out)
    again = relay.consume_messages(spark, src, output_dir=out)
    assert sorted(r.event_id for r in got.collect()) == sorted(r.event_id for r in again.collect()) == [1, 2, 3]
    assert not os.path.exists(f"{out}/checkpoint/state")
