"""Edge cases of the column expressions and declared rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyfold.functions import paths
from skyfold.functions.dates import calendar_months, normalize_dates, report_locations, validate_periods
from skyfold.operators import deploy, rules
from skyfold.operators.downloads import download_responses, request_object_keys
from skyfold.sources.tables import SCHEMAS

from .builders import table, ts


def test_lenient_date_parsing(spark):
    df = spark.createDataFrame([("2024-1-5",), ("2024-02-30",), ("2024–1–5",), (None,)], "t string")
    got = [r.t_date for r in normalize_dates(df, "t").collect()]
    assert got == [dt.date(2024, 1, 5), None, None, None]


def test_report_locations_move_first_day_back(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 1), dt.date(2025, 5, 1)), (dt.date(2024, 6, 1), dt.date(2025, 1, 1)),
                                (dt.date(2025, 1, 1), dt.date(2025, 5, 15))], "period_start date, period_end date")
    rows = report_locations(df).collect()
    assert [r.directory for r in rows] == ["2025/04", "2024/12", "2025/05"]
    assert rows[0].display_end == dt.date(2025, 4, 30)
    assert (rows[0].file_period, rows[0].range_suffix) == ("2025-01-01_to_2025-05-01", "_202501_to_202505")


def test_calendar_month_divisor():
    assert calendar_months(dt.date(2023, 1, 1), dt.date(2023, 12, 31)) == 11
    assert calendar_months(dt.date(2023, 3, 2), dt.date(2023, 3, 20)) == 1


def test_validate_periods(spark):
    df = spark.createDataFrame([("2025-01-01", "2026-02-01", dt.date(2026, 3, 1)),
                                ("2025-05-01", "2025-04-01", dt.date(2026, 3, 1)),
                                (None, None, dt.date(2026, 3, 1)),
                                ("2025-13-01", "2025-04-01", dt.date(2026, 3, 1))],
                               "s string, e string, as_of date")
    rows = validate_periods(df, "s", "e", "as_of").collect()
    assert rows[0].valid and rows[0].warn_long and rows[0].whole_months == 13
    assert not rows[1].valid and "before" in rows[1].error
    assert rows[2].valid and rows[2].start_date == dt.date(2025, 9, 1) and rows[2].end_date == dt.date(2026, 3, 1)
    assert not rows[3].valid


def test_path_conventions(spark):
    rows = [(1, ts("2026-01-01T00:00:00"), "GET", "/pki/p/a.pem/x", "192.0.2.1", "ua"),
            (2, ts("2026-01-01T00:00:00"), "GET", "/pki/p", "192.0.2.1", "ua"),
            (3, ts("2026-01-01T00:00:00"), "GET", "//a+b%20c", "192.0.2.1", "ua"),
            (4, ts("2026-01-01T00:00:00"), "GET", "/100%", "192.0.2.1", "ua"),
            (5, ts("2026-01-01T00:00:00"), "GET", "/", "192.0.2.1", "ua")]
    got = {r.request_id: r for r in request_object_keys(table(spark, "requests", rows)).collect()}
    assert (got[1].project_key, got[1].project_status) == ("root-folder/pki/p/a.pem", 200)
    assert (got[2].project_key, got[2].project_status) == (None, 400)
    assert got[1].strip_prefix_key == "p/a.pem/x"
    assert got[3].decoded_key == "a b c" and got[3].plain_key == "a+b%20c"
    assert got[4].decoded_key == "100%"
    assert got[5].plain_key == "" and got[5].decoded_key == ""


@pytest.mark.parametrize("ip,allowed,reason", [
    ("192.0.2.255", True, "allowed"), ("192.0.3.0", False, "outside_ranges"), ("198.51.100.7", True, "allowed"),
    (" 192.0.2.1", False, "invalid_address"), ("2001:db8::1", False, "invalid_address"),
    ("unknown", False, "invalid_address"), (None, False, "invalid_address"), ("192.0.2.256", False, "invalid_address"),
])
def test_ip_policy(spark, ip, allowed, reason):
    df = spark.createDataFrame([(1, ip)], "request_id long, source_ip string")
    row = rules.apply_ip_allowlist(df).first()
    assert (row.allowed, row.reason) == (allowed, reason)


def test_routes(spark):
    df = spark.createDataFrame([(1, "/pki/a/b.pem"), (2, "/chat/health"), (3, "/chat/socket.io/?EIO=4"),
                                (4, "/manifests/x"), (5, "/PKI/a"), (6, "/chat/health?x=1")], "request_id long, path string")
    got = {r.request_id: (r.target, r.priority, r.status) for r in rules.route_requests(df).collect()}
    assert got == {1: ("file-retrieval", 1, None), 2: ("chat-app", 10, None), 3: ("chat-app", 101, None),
                   4: ("fixed-404", None, 404), 5: ("fixed-404", None, 404), 6: ("chat-app", 10, None)}


def test_download_body_is_one_line(spark):
    body = bytes(range(256)) * 2
    objects = table(spark, "objects", [("pki/p/e/ca.pem", "pki-store", len(body), ts("2025-01-01T00:00:00"), body),
                                       ("pki/p/e/ca.crt", "pki-store", 1, ts("2025-01-01T00:00:00"), b"x")])
    requests = table(spark, "requests", [
        (1, ts("2026-01-01T00:00:00"), "GET", "/pki/p/e/ca.pem", "192.0.2.1", "ua"),
        (2, ts("2026-01-01T00:00:00"), "GET", "/pki/p/e/ca.pem", "203.0.113.9", "ua"),
        (3, ts("2026-01-01T00:00:00"), "GET", "/pki/p/e/missing.pem", "192.0.2.1", "ua"),
        (4, ts("2026-01-01T00:00:00"), "GET", "/", "192.0.2.1", "ua"),
        (5, ts("2026-01-01T00:00:00"), "GET", "/pki/p/e/ca.crt", "192.0.2.1", "ua")])
    got = {r.request_id: r for r in download_responses(requests, objects).collect()}
    import base64
    assert got[1].status == 200 and got[1].body == base64.b64encode(body).decode()
    assert got[1].content_type == "application/x-pem-file" and got[1].disposition == 'attachment; filename="ca.pem"'
    assert [got[i].status for i in (2, 3, 4, 5)] == [403, 404, 400, 200]
    assert got[5].content_type == "application/x-x509-ca-cert" and got[2].body is None


def test_extension_rule(spark):
    df = spark.createDataFrame([("a/b/README",), ("x/y.PDF",), ("z/archive.tar.gz",), ("q/file name.bin",)], "key string")
    got = [r.t for r in df.select(paths.extension_rule_type(paths.file_name(F.col("key"))).alias("t")).collect()]
    assert got == ["application/octet-stream", "application/pdf", "application/gzip", "application/octet-stream"]


def test_resource_names(spark):
    df = spark.createDataFrame([("a-b-c-d-e-f",), ("a-b",), ("a--c-d-e",), (None,)], "resource_name string")
    rows = deploy.parse_resource_names(df).collect()
    assert rows[0].name_valid and rows[0].ec2number == "e-f"
    assert [r.name_valid for r in rows[1:]] == [False, False, False]


def test_image_tags(spark):
    sha = "0123456789abcdef0123456789abcdef01234567"
    df = spark.createDataFrame([("v1", sha), ("", sha), (None, sha.upper()), (None, "main"), (None, None), ("", "")],
                               "docker_tag string, git_ref string")
    got = [r.t for r in df.select(deploy.derive_image_tag(F.col("docker_tag"), F.col("git_ref")).alias("t")).collect()]
    assert got == ["v1", "01234567", sha.upper(), "main", "latest", "latest"]


def test_expand_all_to_catalog(spark):
    df = spark.createDataFrame([(1, "all"), (2, "ALL"), (3, "notifier")], "request_id long, service string")
    rows = deploy.expand_service_requests(df, ["a-core", "b"]).orderBy("request_id", "position").collect()
    assert [(r.request_id, r.service, r.position) for r in rows] == [(1, "a-core", 1), (1, "b", 2), (2, "ALL", None),
                                                                      (3, "notifier", None)]


def test_required_fields(spark):
    df = spark.createDataFrame([(1, "a-b-c-d-e", "x"), (2, "", None), (3, " ", "")],
                               "request_id long, resource_name string, service string")
    got = {r.request_id: (r.missing, r.status) for r in deploy.validate_required_fields(
        df, ["resource_name", "service"]).collect()}
    assert got == {1: ("", 200), 2: ("resource_name, service", 400), 3: ("service", 400)}


def test_json_parameters(spark):
    df = spark.createDataFrame([(1, '{"A": "x", "B": 2, "C": null, "D": {"e": [1]}}'), (2, "{}"), (3, "[1]"),
                                (4, "{not json"), (5, None), (6, '{"A": 1, "A": 2}')], "request_id long, parameters string")
    got = {(r.request_id, r.param_key): r.param_value for r in deploy.explode_json_parameters(df).collect()}
    assert got == {(1, "A"): "x", (1, "B"): "2", (1, "C"): None, (1, "D"): '{"e":[1]}', (6, "A"): "2"}


def test_dispatch_on_main_asking_for_dev(spark):
    schema = SCHEMAS["ci_events"]
    rows = [(1, ts("2026-01-01T00:00:00"), "workflow_dispatch", None, "refs/heads/main", None, "dev", "r", "s"),
            (2, ts("2026-01-01T00:00:00"), "workflow_dispatch", None, "refs/heads/x", None, "Prod", "r", "s"),
            (3, ts("2026-01-01T00:00:00"), "workflow_dispatch", None, "refs/heads/x", None, None, "r", "s"),
            (4, ts("2026-01-01T00:00:00"), "pull_request", "opened", "refs/pull/1", "refs/heads/main", None, "r", "s"),
            (5, ts("2026-01-01T00:00:00"), "push", None, "refs/heads/feature", "refs/heads/main", None, "r", "s")]
    got = sorted((r.event_id, r.job) for r in rules.ci_build_dispatch(spark.createDataFrame(rows, schema)).collect())
    assert got == [(1, "dev-build"), (1, "prod-build"), (3, "dev-build")]
    kept = {r.event_id: r.group for r in rules.filter_webhook_events(spark.createDataFrame(rows, schema)).collect()}
    assert kept == {5: 1}


def test_lifecycle_keeps_newest_tagged(spark):
    rows = [(f"d{i:02d}", "repo", [f"t{i}"], ts(f"2026-01-{i + 1:02d}T00:00:00"), 1) for i in range(12)]
    rows += [("u1", "repo", [], ts("2026-02-01T00:00:00"), 1), ("u2", "repo", None, ts("2026-02-01T00:00:00"), 1),
             ("tie", "repo", ["x"], ts("2026-01-12T00:00:00"), 1)]
    got = {r.digest: (r.rank, r.action) for r in rules.image_lifecycle_expiry(table(spark, "images", rows)).collect()}
    assert got["d11"] == (1, "keep") and got["tie"] == (2, "keep")
    assert got["d02"] == (11, "expire") and got["u1"] == (None, "untouched") and got["u2"] == (None, "untouched")
    assert sum(1 for v in got.values() if v[1] == "keep") == 10


def test_deny_only_policy_denies_everyone(spark):
    df = spark.createDataFrame([(1, "192.0.2.1"), (2, "10.0.0.1")], "request_id long, source_ip string")
    deny_only = (rules.IpStatement("Deny", ("10.0.0.0/8",)),)
    got = {r.request_id: r.allowed for r in rules.apply_ip_allowlist(df, statements=deny_only).collect()}
    assert got == {1: False, 2: False}
    allow_some = (rules.IpStatement("Allow", ("192.0.2.0/24",)), rules.IpStatement("Deny", ("192.0.2.128/25",)))
    df2 = spark.createDataFrame([(1, "192.0.2.1"), (2, "192.0.2.200"), (3, "192.0.2.127")],
                                "request_id long, source_ip string")
    got = {r.request_id: r.allowed for r in rules.apply_ip_allowlist(df2, statements=allow_some).collect()}
    assert got == {1: True, 2: False, 3: True}


def test_one_named_parameter(spark):
    df = spark.createDataFrame([(1, '{"ENV": "dev", "DEBUG": "true"}'), (2, "{}")], "request_id long, parameters string")
    got = [(r.request_id, r.param_key, r.param_value) for r in deploy.explode_json_parameters(df, name="ENV").collect()]
    assert got == [(1, "ENV", "dev")]


def test_project_mode_downloads(spark):
    objects = table(spark, "objects", [("root-folder/pki/p/e", "pki-store", 1, ts("2025-01-01T00:00:00"), b"x")])
    requests = table(spark, "requests", [
        (1, ts("2026-01-01T00:00:00"), "GET", "/pki/p/e/extra", "192.0.2.1", "ua"),
        (2, ts("2026-01-01T00:00:00"), "GET", "/pki/p", "192.0.2.1", "ua")])
    got = {r.request_id: r.status for r in download_responses(requests, objects, mode="project").collect()}
    assert got == {1: 200, 2: 400}


def test_numbering_by_many_tasks_equals_one_window(spark):
    from pyspark.sql import Window
    from skyfold.operators.ranking import row_numbers
    base = ts("2026-01-01T00:00:00")
    rows = [(f"sha{i:05d}", "hot" if i % 3 else f"r{i % 7}", [f"t{i}"], base + dt.timedelta(minutes=(i * 37) % 500 if i < 2000 else 7), 1)
            for i in range(3000)] + [(f"none{i}", None, [], base, 1) for i in range(5)]
    images = table(spark, "images", rows)
    split = row_numbers(images, "repository", F.col("pushed_at").desc(), F.col("digest").asc())
    window = Window.partitionBy("repository").orderBy(F.col("pushed_at").desc(), F.col("digest").asc())
    plain = images.withColumn("row_number", F.row_number().over(window))
    got = {r.digest: r.row_number for r in split.collect()}
    want = {r.digest: r.row_number for r in plain.collect()}
    assert got == want


def test_root_stack_walk_handles_cycles_and_dangling_parents(spark, tmp_path):
    from skyfold.operators.inventory import resource_root_stack
    captured = ts("2026-06-30T00:00:00")
    links = {"stack": None, "lb": "stack", "listener": "lb", "orphan": "gone", "a": "b", "b": "a", "into": "a",
             "deep5": "deep4", "deep4": "deep3", "deep3": "deep2", "deep2": "deep1", "deep1": "stack"}
    rows = [(arn, "x", arn, None, None, parent, None, i, [], None, captured) for i, (arn, parent) in enumerate(links.items())]
    got = {r.resource_arn: (r.root_arn, r.depth)
           for r in resource_root_stack(table(spark, "resources", rows), str(tmp_path)).collect()}
    assert got["stack"] == ("stack", 0) and got["listener"] == ("stack", 2) and got["orphan"] == ("orphan", 0)
    assert got["deep5"] == ("stack", 5)
    assert got["a"] == (None, None) and got["b"] == (None, None) and got["into"] == (None, None)


def test_a_service_named_others_joins_the_rest(spark):
    from skyfold.operators.ranking import rank_categories, top_services_with_others
    cells = spark.createDataFrame([("2025-07", "Others", 9), ("2025-07", "A", 5), ("2025-07", "B", 1)], "month string, service string, cost int")
    series = top_services_with_others(cells.withColumn("cost", cells.cost.cast("decimal(28,10)")), n=2)
    assert {(r.category, int(r.cost), r.is_other) for r in series.collect()} == {("Others", 10, True), ("A", 5, False)}
    assert {(r.category, r["rank"]) for r in rank_categories(series).collect()} == {("A", 1), ("Others", 2)}


def test_an_address_must_match_whole(spark):
    from skyfold.functions.network import IPV4_PATTERN
    found = spark.createDataFrame([("192.0.2.1",), ("192.0.2.1\n",)], "ip string").where(f"ip rlike r'{IPV4_PATTERN}'")
    assert found.count() == 1


def test_an_impossible_date_in_a_manifest_is_reported():
    from skyfold.operators.manifests import extract_manifest
    assert extract_manifest(b"metadata: {tag: 2024-02-30}")[0] == 500
