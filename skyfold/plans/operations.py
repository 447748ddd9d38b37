"""Operations jobs over inventory, deploy requests, CI events, images,
request logs and stored objects."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.operators import deploy, downloads, inventory, rules
from skyfold.session import job_dir
from skyfold.sources.tables import copies_once, read_table

# Deployable services in catalog order; a request for 'all' deploys each.
SERVICE_CATALOG = (
    "auth-core", "billing-core", "api-gateway", "chat-relay", "file-gateway",
    "report-worker", "notifier", "search-indexer", "admin-portal", "metrics-agent",
)
# Output keys of a service stack that the deploy scripts look up.
WANTED_OUTPUTS = ("ServiceUrl", "ListenerArn")
# Domain looked up in addition to the tagged ones, to report a missing balancer.
PROBE_DOMAINS = ("nowhere.example.com",)


def stacks_by_tag(spark: SparkSession, tables_dir: str, key: str = "Project", value: str = "atlas") -> DataFrame:
    """Stacks carrying the tag ``key=value``."""
    return inventory.stacks_by_tag(read_table(spark, tables_dir, "resources"), key, value)


def running_instances_by_tag(spark: SparkSession, tables_dir: str, project: str = "atlas") -> DataFrame:
    """Running instances of one project with their private IP."""
    return inventory.running_instances_by_tag(read_table(spark, tables_dir, "resources"), project)


def https_listeners_by_tag(spark: SparkSession, tables_dir: str, extra_domains=PROBE_DOMAINS) -> DataFrame:
    """Per domain, its first tagged balancer and that balancer's HTTPS listeners."""
    return inventory.https_listeners_by_tag(read_table(spark, tables_dir, "resources"), extra_domains)


def resolve_stack_outputs(spark: SparkSession, tables_dir: str, wanted=WANTED_OUTPUTS) -> DataFrame:
    """Requested outputs of every stack, flagged ok, empty or missing."""
    return inventory.resolve_stack_outputs(read_table(spark, tables_dir, "resources"), wanted)


def resource_root_stack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level resource and depth of every inventory resource."""
    work = job_dir(spark, "resource_root_stack", fresh=True)
    return inventory.resource_root_stack(read_table(spark, tables_dir, "resources"), work)


def _deployments(spark, tables_dir):
    return read_table(spark, tables_dir, "deployments")


def deploy_request_expansion(spark: SparkSession, tables_dir: str, catalog=SERVICE_CATALOG,
                             output_dir: str | None = None) -> DataFrame:
    """Valid deploy requests expanded to one row per service with stack,
    template and image tag. Rejected requests (bad resource name or missing
    service) are written aside with the reason."""
    parsed = deploy.parse_resource_names(_deployments(spark, tables_dir))
    has_service = F.coalesce(F.length("service") > 0, F.lit(False))
    reason = (F.when(~F.col("name_valid"), F.lit("bad resource name"))
               .when(~has_service, F.lit("missing service")))
    checked = parsed.withColumn("reason", reason)
    root = output_dir or job_dir(spark, "deploy_request_expansion", source=tables_dir)
    checked.where(F.col("reason").isNotNull()).select("request_id", "resource_name", "service", "reason") \
        .write.mode("overwrite").parquet(f"{root}/rejected")
    valid = deploy.expand_service_requests(checked.where(F.col("reason").isNull()), catalog)
    svc, env = F.col("service"), F.col("environment")
    return valid.select(
        "request_id", "service", "position", "environment", "ec2number",
        deploy.stack_name(svc, env).alias("stack_name"),
        deploy.template_name(svc).alias("template"),
        deploy.derive_image_tag(F.col("docker_tag"), F.col("git_ref")).alias("image_tag"))


def validate_required_fields(spark: SparkSession, tables_dir: str,
                             required=("resource_name", "service")) -> DataFrame:
    """Missing required fields of each deploy request and its status."""
    return deploy.validate_required_fields(_deployments(spark, tables_dir), required)


def explode_json_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and value rows of each deploy request's JSON parameters."""
    return deploy.explode_json_parameters(_deployments(spark, tables_dir))


def _ci_events(spark, tables_dir, *columns):
    return copies_once(read_table(spark, tables_dir, "ci_events"), *columns)


def ci_build_dispatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build jobs started by each source-control event."""
    return rules.ci_build_dispatch(_ci_events(spark, tables_dir, "event_id", "event", "ref", "base_ref",
                                              "environment"))


def filter_webhook_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Webhook events that start the build runners, with the group passed."""
    events = _ci_events(spark, tables_dir, "event_id", "event", "action", "base_ref", "repository")
    return rules.filter_webhook_events(events).select("event_id", "repository", "group")


def image_lifecycle_expiry(spark: SparkSession, tables_dir: str, keep: int = 10) -> DataFrame:
    """Registry lifecycle rule: keep the newest tagged images per repository."""
    return rules.image_lifecycle_expiry(read_table(spark, tables_dir, "images"), keep)


def _requests(spark, tables_dir, *columns):
    return copies_once(read_table(spark, tables_dir, "requests"), *columns)


def apply_ip_allowlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request allowed or denied by the API's source-address policy."""
    return rules.apply_ip_allowlist(_requests(spark, tables_dir, "request_id", "source_ip"))


def route_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's target under the load balancer's path rules."""
    return rules.route_requests(_requests(spark, tables_dir, "request_id", "path"))


def request_object_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object key of each request path under the four path conventions."""
    return downloads.request_object_keys(_requests(spark, tables_dir, "request_id", "path"))


def classify_content_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download headers of every stored object under the three type rules."""
    return downloads.classify_content_types(read_table(spark, tables_dir, "objects").select("key"))


def file_download_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk answers of the file download service."""
    return downloads.download_responses(_requests(spark, tables_dir, "request_id", "path", "source_ip"),
                                        read_table(spark, tables_dir, "objects"))


def download_outcomes_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly request and byte counts per download status."""
    return downloads.download_outcomes_hourly(_requests(spark, tables_dir, "request_id", "ts", "path", "source_ip"),
                                              read_table(spark, tables_dir, "objects"))


RETENTION_AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def log_retention(spark: SparkSession, tables_dir: str, as_of: dt.datetime = RETENTION_AS_OF,
                  retention: dt.timedelta = rules.RETENTION, output_dir: str | None = None) -> DataFrame:
    """Seven-day retention per log group: counts kept and expired. The kept
    events are written as the new stored log table (expired ones removed)."""
    logs = read_table(spark, tables_dir, "log_records")
    root = output_dir or job_dir(spark, "log_retention", source=tables_dir)
    copies_once(logs.where(F.col("ts") >= rules.retention_cutoff(as_of, retention))).write.mode("overwrite").parquet(f"{root}/kept")
    return rules.log_retention(copies_once(logs, "event_id", "log_group", "ts"), as_of, retention)  # counting needs no messages


def probe_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile latency per target."""
    from skyfold.streaming.health import latency_percentiles
    return latency_percentiles(copies_once(read_table(spark, tables_dir, "probes"), "probe_id", "target", "latency_s"))


STACKS_BY_TAG_SQL = """
SELECT resource_arn, name FROM resources
WHERE kind = 'stack' AND len(list_filter(tags, lambda t: t.key = 'Project' AND t.value = 'atlas')) > 0"""

RUNNING_INSTANCES_BY_TAG_SQL = """
SELECT resource_arn, private_ip FROM resources
WHERE kind = 'instance' AND state = 'running'
  AND len(list_filter(tags, lambda t: t.key = 'Project' AND t.value = 'atlas')) > 0"""

HTTPS_LISTENERS_BY_TAG_SQL = """
WITH tagged AS (
    SELECT t.tag.value AS domain, resource_arn, position
    FROM (SELECT resource_arn, position, unnest(tags) AS tag FROM resources WHERE kind = 'load_balancer') t
    WHERE t.tag.key = 'Domain_name' AND t.tag.value IS NOT NULL
),
first AS (SELECT domain, arg_min(resource_arn, position) AS balancer_arn FROM tagged GROUP BY domain),
domains AS (
    SELECT domain, balancer_arn FROM first
    UNION ALL
    SELECT 'nowhere.example.com', NULL WHERE 'nowhere.example.com' NOT IN (SELECT domain FROM first)
),
listeners AS (SELECT parent_arn, resource_arn AS listener_arn FROM resources WHERE kind = 'listener' AND protocol = 'HTTPS')
SELECT d.domain, d.balancer_arn, l.listener_arn,
       CASE WHEN d.balancer_arn IS NULL THEN 'no_balancer' WHEN l.listener_arn IS NULL THEN 'no_https_listener'
            ELSE 'found' END AS outcome
FROM domains d LEFT JOIN listeners l ON l.parent_arn = d.balancer_arn"""

RESOLVE_STACK_OUTPUTS_SQL = """
WITH wanted AS (SELECT * FROM (VALUES ('ServiceUrl'), ('ListenerArn')) w(output_key)),
pairs AS (
    SELECT s.resource_arn, w.output_key, list_filter(s.outputs, lambda o: o.key = w.output_key)[1].value AS value
    FROM resources s CROSS JOIN wanted w WHERE s.kind = 'stack'
)
SELECT resource_arn, output_key, value,
       CASE WHEN value IS NULL THEN 'missing' WHEN value = '' THEN 'empty' ELSE 'ok' END AS status
FROM pairs"""

RESOURCE_ROOT_STACK_SQL = """
WITH RECURSIVE nodes AS (
    SELECT r.resource_arn, r.kind, p.resource_arn AS parent FROM resources r
    LEFT JOIN resources p ON r.parent_arn = p.resource_arn
),
walk(start, node, depth) AS (
    SELECT resource_arn, resource_arn, 0 FROM nodes
    UNION ALL
    SELECT w.start, n.parent, w.depth + 1 FROM walk w JOIN nodes n ON n.resource_arn = w.node
    WHERE n.parent IS NOT NULL AND w.depth < (SELECT COUNT(*) FROM nodes)
),
ends AS (
    SELECT w.start, w.node, w.depth FROM walk w JOIN nodes n ON n.resource_arn = w.node WHERE n.parent IS NULL
)
SELECT n.resource_arn, n.kind, e.node AS root_arn, CAST(e.depth AS INTEGER) AS depth
FROM nodes n LEFT JOIN ends e ON e.start = n.resource_arn"""

DEPLOY_REQUEST_EXPANSION_SQL = """
WITH catalog AS (
    SELECT * FROM (VALUES ('auth-core', 1), ('billing-core', 2), ('api-gateway', 3), ('chat-relay', 4),
        ('file-gateway', 5), ('report-worker', 6), ('notifier', 7), ('search-indexer', 8), ('admin-portal', 9),
        ('metrics-agent', 10)) c(name, position)
),
parsed AS (
    SELECT *, string_split(resource_name, '-') AS parts FROM deployments
),
named AS (
    SELECT *, parts[1] AS product, parts[2] AS project, parts[3] AS domain, parts[4] AS env,
           array_to_string(parts[5:], '-') AS ec2number
    FROM parsed
),
valid AS (
    SELECT * FROM named
    WHERE len(parts) >= 5 AND product <> '' AND project <> '' AND domain <> '' AND env <> ''
      AND ec2number <> '' AND COALESCE(service, '') <> ''
),
expanded AS (
    SELECT v.request_id, c.name AS service, CAST(c.position AS INTEGER) AS position, v.env, v.ec2number,
           v.docker_tag, v.git_ref
    FROM valid v JOIN catalog c ON v.service = 'all'
    UNION ALL
    SELECT request_id, service, NULL, env, ec2number, docker_tag, git_ref FROM valid WHERE service <> 'all'
)
SELECT request_id, service, position, env AS environment, ec2number,
       service || '-' || env || '-stack' AS stack_name,
       CASE WHEN ends_with(service, '-core') THEN service || '-template.yaml' ELSE service || '.yaml' END AS template,
       CASE WHEN COALESCE(docker_tag, '') <> '' THEN docker_tag
            WHEN regexp_full_match(COALESCE(git_ref, ''), '[0-9a-f]{40}') THEN substr(git_ref, 1, 8)
            WHEN COALESCE(git_ref, '') <> '' THEN git_ref ELSE 'latest' END AS image_tag
FROM expanded"""

VALIDATE_REQUIRED_FIELDS_SQL = """
SELECT request_id,
       array_to_string(list_filter([CASE WHEN COALESCE(resource_name, '') = '' THEN 'resource_name' END,
                                    CASE WHEN COALESCE(service, '') = '' THEN 'service' END], lambda x: x IS NOT NULL),
                       ', ') AS missing,
       CASE WHEN COALESCE(resource_name, '') = '' OR COALESCE(service, '') = '' THEN 400 ELSE 200 END AS status
FROM deployments"""

EXPLODE_JSON_PARAMETERS_SQL = """
WITH objects AS (
    SELECT request_id, parameters::JSON AS j FROM deployments
    WHERE json_valid(parameters) AND json_type(parameters) = 'OBJECT'
),
members AS (SELECT request_id, j, unnest(json_keys(j)) AS param_key FROM objects)
SELECT DISTINCT request_id, param_key,
       CASE WHEN json_type(j, '$."' || param_key || '"') = 'NULL' THEN NULL
            ELSE json_extract_string(j, '$."' || param_key || '"') END AS param_value
FROM members"""

CI_BUILD_DISPATCH_SQL = """
WITH events AS (SELECT DISTINCT ON (event_id) * FROM ci_events),
triggered AS (
    SELECT *, COALESCE(environment, 'dev') AS env FROM events
    WHERE (event = 'push' AND ref IN ('refs/heads/main', 'refs/heads/develop'))
       OR (event = 'pull_request' AND base_ref = 'refs/heads/main')
       OR event = 'workflow_dispatch'
)
SELECT event_id, 'dev-build' AS job, 'small' AS instance_size, 'myProject-dev' AS project_name FROM triggered
WHERE ref = 'refs/heads/develop' OR (event = 'workflow_dispatch' AND env = 'dev')
UNION ALL
SELECT event_id, 'prod-build', 'large', 'myProject-prod' FROM triggered
WHERE ref = 'refs/heads/main' OR (event = 'workflow_dispatch' AND env = 'prod')
UNION ALL
SELECT event_id, 'test-build', 'medium', 'myProject-test' FROM triggered
WHERE event = 'workflow_dispatch' AND env = 'test'"""

FILTER_WEBHOOK_EVENTS_SQL = """
WITH events AS (SELECT DISTINCT ON (event_id) * FROM ci_events)
SELECT event_id, repository,
       CASE WHEN event = 'push' AND regexp_matches(base_ref, '^refs/heads/main$') THEN 1 ELSE 2 END AS "group"
FROM events
WHERE COALESCE(event = 'push' AND regexp_matches(base_ref, '^refs/heads/main$'), false)
   OR COALESCE(event = 'workflow_job' AND action = 'queued', false)"""

IMAGE_LIFECYCLE_EXPIRY_SQL = """
WITH tagged AS (
    SELECT digest, repository,
           CAST(row_number() OVER (PARTITION BY repository ORDER BY pushed_at DESC, digest) AS INTEGER) AS rank
    FROM images WHERE COALESCE(len(tags), 0) > 0
)
SELECT digest, repository, rank, CASE WHEN rank <= 10 THEN 'keep' ELSE 'expire' END AS action FROM tagged
UNION ALL
SELECT digest, repository, NULL, 'untouched' FROM images WHERE COALESCE(len(tags), 0) = 0"""

# Dotted IPv4 address check and its two allowed /24 ranges.
_IPV4_SQL = ("regexp_full_match(COALESCE(source_ip, ''), "
             "'(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}')")
_ALLOWED_SQL = (f"({_IPV4_SQL} AND (starts_with(source_ip, '192.0.2.') OR starts_with(source_ip, '198.51.100.')))")

APPLY_IP_ALLOWLIST_SQL = f"""
WITH requests_once AS (SELECT DISTINCT ON (request_id) * FROM requests)
SELECT request_id, source_ip, {_ALLOWED_SQL} AS allowed,
       CASE WHEN NOT {_IPV4_SQL} THEN 'invalid_address' WHEN {_ALLOWED_SQL} THEN 'allowed'
            ELSE 'outside_ranges' END AS reason
FROM requests_once"""

ROUTE_REQUESTS_SQL = """
WITH requests_once AS (SELECT DISTINCT ON (request_id) *, split_part(path, '?', 1) AS p FROM requests)
SELECT request_id,
       CASE WHEN regexp_full_match(p, '/pki/.*') THEN 'file-retrieval'
            WHEN p = '/chat/health' THEN 'chat-app'
            WHEN regexp_full_match(p, '/chat/.*') THEN 'chat-app' ELSE 'fixed-404' END AS target,
       CASE WHEN regexp_full_match(p, '/pki/.*') THEN 1 WHEN p = '/chat/health' THEN 10
            WHEN regexp_full_match(p, '/chat/.*') THEN 101 END AS priority,
       CASE WHEN NOT (regexp_full_match(p, '/pki/.*') OR regexp_full_match(p, '/chat/.*')) THEN 404 END AS status
FROM requests_once"""

# Key derivation of the download endpoints.
_PLAIN_KEY_SQL = "regexp_replace(path, '^/+', '')"
_DECODED_KEY_SQL = f"url_decode(replace({_PLAIN_KEY_SQL}, '+', ' '))"

REQUEST_OBJECT_KEYS_SQL = f"""
WITH requests_once AS (
    SELECT DISTINCT ON (request_id) *, list_filter(string_split(path, '/'), lambda s: s <> '') AS segs FROM requests
),
keyed AS (
    SELECT *, CASE WHEN len(segs) >= 3 AND segs[1] = 'pki'
                   THEN 'root-folder/pki/' || segs[2] || '/' || segs[3] END AS project_key
    FROM requests_once
)
SELECT request_id, path, {_PLAIN_KEY_SQL} AS plain_key,
       regexp_replace({_PLAIN_KEY_SQL}, '^pki/', '') AS strip_prefix_key,
       {_DECODED_KEY_SQL} AS decoded_key, project_key,
       CASE WHEN project_key IS NULL THEN 400 ELSE 200 END AS project_status
FROM keyed"""

CLASSIFY_CONTENT_TYPES_SQL = """
WITH named AS (
    SELECT key, regexp_extract(key, '[^/]*$') AS file_name FROM objects
),
typed AS (
    SELECT *, CASE WHEN contains(file_name, '.') THEN lower(regexp_extract(file_name, '[^.]*$')) END AS ext FROM named
)
SELECT key, file_name, 'application/x-x509-ca-cert' AS ca_rule_type,
       CASE WHEN ends_with(file_name, '.pem') THEN 'application/x-pem-file' ELSE 'application/x-x509-ca-cert' END
           AS pem_rule_type,
       CASE ext WHEN 'pem' THEN 'application/x-pem-file' WHEN 'crt' THEN 'application/x-x509-ca-cert'
                WHEN 'yaml' THEN 'application/yaml' WHEN 'json' THEN 'application/json' WHEN 'txt' THEN 'text/plain'
                WHEN 'zip' THEN 'application/zip' WHEN 'gz' THEN 'application/gzip' WHEN 'png' THEN 'image/png'
                WHEN 'pdf' THEN 'application/pdf' ELSE 'application/octet-stream' END AS extension_rule_type,
       'attachment; filename="' || file_name || '"' AS attachment,
       'inline; filename="' || file_name || '"' AS inline
FROM typed"""

_DOWNLOADS_SQL = f"""
WITH requests_once AS (SELECT DISTINCT ON (request_id) * FROM requests),
resolved AS (
    SELECT *, {_ALLOWED_SQL} AS allowed, {_DECODED_KEY_SQL} AS object_key FROM requests_once
),
looked AS (
    SELECT r.*, o.key AS found_key, o.content, o.size_bytes,
           CASE WHEN NOT r.allowed THEN 403 WHEN COALESCE(r.object_key, '') = '' THEN 400
                WHEN o.key IS NULL THEN 404 ELSE 200 END AS status
    FROM resolved r LEFT JOIN objects o ON r.allowed AND r.object_key <> '' AND o.key = r.object_key
)"""

FILE_DOWNLOAD_SERVICE_SQL = _DOWNLOADS_SQL + """
SELECT request_id, status, object_key,
       CASE WHEN status = 200 THEN regexp_extract(object_key, '[^/]*$') END AS file_name,
       CASE WHEN status = 200 THEN CASE WHEN ends_with(regexp_extract(object_key, '[^/]*$'), '.pem')
            THEN 'application/x-pem-file' ELSE 'application/x-x509-ca-cert' END END AS content_type,
       CASE WHEN status = 200 THEN 'attachment; filename="' || regexp_extract(object_key, '[^/]*$') || '"' END
           AS disposition,
       CASE WHEN status = 200 THEN base64(content) END AS body
FROM looked"""

DOWNLOAD_OUTCOMES_HOURLY_SQL = _DOWNLOADS_SQL + """
SELECT make_timestamp(epoch_us(date_trunc('hour', timezone('UTC', ts)))) AS hour, status, COUNT(*) AS requests,
       SUM(CASE WHEN status = 200 THEN size_bytes ELSE 0 END)::BIGINT AS bytes
FROM looked GROUP BY 1, 2"""

LOG_RETENTION_SQL = """
WITH logs AS (SELECT DISTINCT ON (event_id) * FROM log_records)
SELECT log_group, COUNT(*) FILTER (WHERE ts >= TIMESTAMPTZ '2026-06-24 00:00:00+00') AS kept,
       COUNT(*) FILTER (WHERE ts < TIMESTAMPTZ '2026-06-24 00:00:00+00') AS expired,
       MIN(ts) FILTER (WHERE ts >= TIMESTAMPTZ '2026-06-24 00:00:00+00') AS oldest_kept
FROM logs GROUP BY log_group"""
