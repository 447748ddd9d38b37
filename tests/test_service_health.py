"""Availability against a plain walk through the probes, and its law."""

import datetime as dt
from collections import defaultdict

import pytest

from skyfold.plans import service_health
from skyfold.sources.tables import read_table

from .conftest import tables


def plain_availability(probes):
    seconds, spans = defaultdict(lambda: [0.0, 0.0]), {}
    for target in {p.target for p in probes}:
        state, since, passes, failures = None, None, 0, 0
        own = sorted({(p.ts, p.probe_id, p.http_status == 200 and p.latency_s is not None and p.latency_s <= 5) for p in probes if p.target == target})
        changes = []
        for ts, _, ok in own:
            passes, failures = (passes + 1, 0) if ok else (0, failures + 1)
            new = 0 if passes == 2 and state != 0 else 1 if failures == 3 and state != 1 else None
            if new is not None:
                state = new
                changes.append((ts, new))
        for (start, state), end in zip(changes, [c[0] for c in changes[1:]] + [own[-1][0]]):
            while start < end:
                midnight = dt.datetime.combine(start.date() + dt.timedelta(days=1), dt.time())
                stop = min(end, midnight)
                seconds[target, start.date()][state] += (stop - start).total_seconds()
                start = stop
        if changes:
            spans[target] = (own[-1][0] - changes[0][0]).total_seconds()
    return seconds, spans


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_availability_equals_a_plain_walk(spark, scale):
    folder = tables(scale)
    want, spans = plain_availability(read_table(spark, folder, "probes").collect())
    got = service_health.target_availability(spark, folder).collect()
    assert {(r.target, r.day) for r in got} == {k for k, v in want.items() if sum(v)}
    totals = defaultdict(float)
    for r in got:
        healthy, unhealthy = want[r.target, r.day]
        assert (r.healthy_seconds, r.unhealthy_seconds) == (pytest.approx(healthy), pytest.approx(unhealthy))
        assert r.availability == pytest.approx(healthy / (healthy + unhealthy))
        totals[r.target] += r.healthy_seconds + r.unhealthy_seconds
    for target, total in totals.items():
        assert total == pytest.approx(spans[target])
