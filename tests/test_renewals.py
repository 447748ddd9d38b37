"""Certificates to renew, against a plain walk through all requests."""

import ipaddress
from collections import defaultdict
from urllib.parse import unquote_plus

import pytest

from skyfold.plans.objects import RENEWAL_NOTICE, RENEWALS_AS_OF, certificate_inventory, certificate_renewals
from skyfold.plans.service_health import hourly_peaks
from skyfold.sources.tables import read_table

from .conftest import tables

NETWORKS = [ipaddress.ip_network(n) for n in ("192.0.2.0/24", "198.51.100.0/24")]


def allowed(address):
    try:
        return any(ipaddress.IPv4Address(address) in n for n in NETWORKS)
    except ValueError:
        return False


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_renewals_equal_a_plain_walk(spark, scale):
    folder = tables(scale)
    now, notice = RENEWALS_AS_OF.timestamp(), RENEWAL_NOTICE.total_seconds()
    downloads = defaultdict(list)
    for r in {(r.request_id, r.ts.timestamp(), r.source_ip, r.path) for r in read_table(spark, folder, "requests").collect() if r.ts}:
        if r[1] < now and r[3] is not None and allowed(r[2]):
            downloads[unquote_plus(r[3].lstrip("/"))].append(r)
    expected = set()
    for c in certificate_inventory(spark, folder).where("status = 200").collect():
        if c.valid_to.timestamp() < now + notice:
            recent = [d for d in downloads[c.key] if d[1] >= now - notice]
            expected.add((c.key, c.valid_to.timestamp() < now, len(recent), len({d[2] for d in recent}), max((d[1] for d in downloads[c.key]), default=None)))
    found = certificate_renewals(spark, folder).collect()
    assert {(r.key, r.expired, r.downloads, r.clients, r.last_download and r.last_download.timestamp()) for r in found} == expected
    assert len(found) == len(expected) and any(e[2] for e in expected) | (scale == "odd")


def test_spans_that_meet_overlap(spark):
    hour = 3_600_000_000
    spans = [(5, 10), (10, 12), (11, 11), (hour - 1, hour - 1), (hour, 3 * hour), (5 * hour, 5 * hour)]
    found = hourly_peaks(spark.createDataFrame(spans, "start long, end long")).selectExpr(
        "unix_micros(hour)", "peak", "unix_micros(peak_at)", "opened", "closed").collect()
    assert {tuple(r) for r in found} == {(0, 2, 10, 4, 4), (hour, 1, hour, 1, 0), (2 * hour, 1, 2 * hour, 0, 0), (3 * hour, 1, 3 * hour, 0, 1), (5 * hour, 1, 5 * hour, 1, 1)}
    assert hourly_peaks(spark.createDataFrame([], "start long, end long")).count() == 0
