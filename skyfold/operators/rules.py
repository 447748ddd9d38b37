"""Declared operational rules applied to tables: the API's source-address
policy, load balancer path routing, webhook filter groups, build job
conditions, the registry lifecycle rule and log retention.

Rule sets are small constants, so each is compiled into one column
expression (a CASE chain or an OR of ANDs) that runs inside whole-stage code
generation, with no join against a rule table.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.functions.network import in_any_cidr, ipv4_to_long
from skyfold.operators.ranking import row_numbers

# The API's resource policy: callers outside these ranges are denied.
ALLOWED_RANGES = ("192.0.2.0/24", "198.51.100.0/24")


@dataclass(frozen=True)
class IpStatement:
    """One statement of a source-address policy: ``effect`` is ``Allow`` or
    ``Deny``; ``cidrs`` None means unconditional; ``negated`` turns an
    ``IpAddress`` condition into ``NotIpAddress``."""
    effect: str
    cidrs: tuple[str, ...] | None = None
    negated: bool = False


# Allow every caller, and deny callers whose address is not in the ranges.
API_POLICY = (IpStatement("Allow"), IpStatement("Deny", ALLOWED_RANGES, negated=True))


def policy_allows(ip_long: Column, statements: Sequence[IpStatement] = API_POLICY) -> Column:
    """True when some Allow statement matches and no Deny statement does. An
    address that is not a valid IPv4 address lies in no range."""
    def matches(st: IpStatement) -> Column:
        if st.cidrs is None:
            return F.lit(True)
        inside = in_any_cidr(ip_long, st.cidrs)
        return ~inside if st.negated else inside

    allow, deny = F.lit(False), F.lit(False)
    for st in statements:
        if st.effect == "Allow":
            allow = allow | matches(st)
        elif st.effect == "Deny":
            deny = deny | matches(st)
        else:
            raise ValueError(f"unknown effect {st.effect!r}")
    return allow & ~deny


def ip_policy(source_ip: Column, allowed_ranges: Sequence[str] = ALLOWED_RANGES,
              statements: Sequence[IpStatement] | None = None) -> tuple[Column, Column]:
    """``(allowed, reason)`` of a source address under a policy (by default:
    allow every caller, deny callers outside ``allowed_ranges``); a Deny wins
    and no matching Allow means denied. Only an exact dotted IPv4 address can
    be inside a range, so anything else is denied."""
    if statements is None:
        statements = (IpStatement("Allow"), IpStatement("Deny", tuple(allowed_ranges), negated=True))
    ip = ipv4_to_long(source_ip)
    allowed = policy_allows(ip, statements)
    reason = (F.when(allowed, F.lit("allowed"))
               .when(ip.isNull(), F.lit("invalid_address"))
               .otherwise(F.lit("outside_ranges")))
    return allowed, reason


def apply_ip_allowlist(requests: DataFrame, allowed_ranges: Sequence[str] = ALLOWED_RANGES,
                       statements: Sequence[IpStatement] | None = None) -> DataFrame:
    """Mark each request allowed or denied with the reason. A small constant
    policy compiles to one expression; a policy with very many ranges would
    instead be joined on the masked network prefix."""
    allowed, reason = ip_policy(F.col("source_ip"), allowed_ranges, statements)
    return requests.select("request_id", "source_ip", allowed.alias("allowed"), reason.alias("reason"))


@dataclass(frozen=True)
class Route:
    priority: int
    pattern: str
    target: str


# The listener's path rules: (priority, path pattern, target group).
LISTENER_RULES = (
    Route(1, "/pki/*", "file-retrieval"),
    Route(10, "/chat/health", "chat-app"),
    Route(101, "/chat/*", "chat-app"),
)
DEFAULT_TARGET = "fixed-404"


def glob_to_regex(pattern: str) -> str:
    """Whole-text regex of a path pattern where ``*`` is any characters."""
    return "^" + ".*".join(re.escape(part) for part in pattern.split("*")) + "$"


def route_requests(requests: DataFrame, rules: Sequence[Route] = LISTENER_RULES,
                   default: str = DEFAULT_TARGET) -> DataFrame:
    """Target of the matching rule with the lowest priority number, on the
    path up to the first ``?``; ``default`` with status 404 otherwise."""
    text = F.substring_index(F.col("path"), "?", 1)
    target, priority = F.lit(default), F.lit(None).cast("int")
    for rule in sorted(rules, key=lambda r: r.priority, reverse=True):
        hit = text.rlike(glob_to_regex(rule.pattern))
        target = F.when(hit, F.lit(rule.target)).otherwise(target)
        priority = F.when(hit, F.lit(rule.priority)).otherwise(priority)
    status = F.when(target == F.lit(default), F.lit(404))
    return requests.select("request_id", target.alias("target"), priority.alias("priority"),
                           status.cast("int").alias("status"))


@dataclass(frozen=True)
class EventFilter:
    field: str
    pattern: str
    regex: bool = False


# Webhook filter groups of the build runners: an event passes a group when it
# passes every filter of it.
RUNNER_FILTER_GROUPS = (
    (EventFilter("event", "push"), EventFilter("base_ref", "^refs/heads/main$", regex=True)),
    (EventFilter("event", "workflow_job"), EventFilter("action", "queued")),
)


def _passes(group: Sequence[EventFilter]) -> Column:
    cond = F.lit(True)
    for f in group:
        c = F.col(f.field)
        cond = cond & (c.rlike(f.pattern) if f.regex else c == F.lit(f.pattern))
    return F.coalesce(cond, F.lit(False))


def filter_webhook_events(events: DataFrame, groups=RUNNER_FILTER_GROUPS) -> DataFrame:
    """Events passing every filter of some group, with the first group passed."""
    group = F.lit(None).cast("int")
    for i in range(len(groups), 0, -1):
        group = F.when(_passes(groups[i - 1]), F.lit(i)).otherwise(group)
    return events.withColumn("group", group).where(F.col("group").isNotNull())


@dataclass(frozen=True)
class BuildJob:
    name: str
    instance_size: str
    project_name: str
    refs: tuple[str, ...]
    dispatch_envs: tuple[str, ...]


# Jobs of the build workflow and the refs or requested environments that
# start them.
BUILD_JOBS = (
    BuildJob("dev-build", "small", "myProject-dev", ("refs/heads/develop",), ("dev",)),
    BuildJob("prod-build", "large", "myProject-prod", ("refs/heads/main",), ("prod",)),
    BuildJob("test-build", "medium", "myProject-test", (), ("test",)),
)
PUSH_REFS = ("refs/heads/main", "refs/heads/develop")
PULL_REQUEST_BASES = ("refs/heads/main",)


def ci_build_dispatch(events: DataFrame, jobs: Sequence[BuildJob] = BUILD_JOBS,
                      keep: Sequence[str] = ()) -> DataFrame:
    """One row per event and build job it starts (an event may start two);
    ``keep`` names event columns to carry along."""
    event, ref = F.col("event"), F.col("ref")
    triggered = (((event == "push") & ref.isin(*PUSH_REFS))
                 | ((event == "pull_request") & F.col("base_ref").isin(*PULL_REQUEST_BASES))
                 | (event == "workflow_dispatch"))
    env = F.coalesce(F.col("environment"), F.lit("dev"))
    dispatch = event == "workflow_dispatch"
    started = []
    for job in jobs:
        cond = F.lit(False)
        if job.refs:
            cond = cond | ref.isin(*job.refs)
        if job.dispatch_envs:
            cond = cond | (dispatch & env.isin(*job.dispatch_envs))
        started.append(F.when(F.coalesce(cond, F.lit(False)),
                              F.struct(F.lit(job.name).alias("job"), F.lit(job.instance_size).alias("instance_size"),
                                       F.lit(job.project_name).alias("project_name"))))
    return (events.where(F.coalesce(triggered, F.lit(False)))
                  .select("event_id", *keep, F.explode(F.array_compact(F.array(*started))).alias("j"))
                  .select("event_id", "j.job", "j.instance_size", "j.project_name", *keep))


def image_lifecycle_expiry(images: DataFrame, keep: int = 10) -> DataFrame:
    """Per repository, keep the ``keep`` newest tagged images (ties by digest)
    and expire older tagged ones; untagged images are untouched.

    Ranks are exact, and a repository that holds a large share of the images is
    numbered by many tasks (:func:`row_numbers`).
    """
    tagged = F.coalesce(F.size(F.col("tags")) > 0, F.lit(False))
    ranked = (row_numbers(images.where(tagged).select("digest", "repository", "pushed_at"), "repository",
                          F.col("pushed_at").desc(), F.col("digest").asc())
              .withColumnRenamed("row_number", "rank")
              .withColumn("action", F.when(F.col("rank") <= keep, F.lit("keep")).otherwise(F.lit("expire"))))
    untouched = (images.where(~tagged)
                       .withColumn("rank", F.lit(None).cast("int"))
                       .withColumn("action", F.lit("untouched")))
    cols = ["digest", "repository", "rank", "action"]
    return ranked.select(*cols).unionByName(untouched.select(*cols))


RETENTION = dt.timedelta(days=7)


def retention_cutoff(as_of: dt.datetime, retention: dt.timedelta = RETENTION) -> Column:
    return F.lit(as_of - retention)


def log_retention(logs: DataFrame, as_of: dt.datetime, retention: dt.timedelta = RETENTION) -> DataFrame:
    """Per log group: events kept (ts at or after ``as_of - retention``),
    events expired, and the oldest kept event time."""
    kept = F.col("ts") >= retention_cutoff(as_of, retention)
    return (logs.groupBy("log_group")
                .agg(F.count_if(kept).alias("kept"), F.count_if(~kept).alias("expired"),
                     F.min(F.when(kept, F.col("ts"))).alias("oldest_kept")))


def recent_events(logs: DataFrame, group: str, as_of: dt.datetime, since: dt.timedelta) -> DataFrame:
    """Events of one group from ``as_of - since`` onward (later ones included)."""
    return logs.where((F.col("log_group") == group) & (F.col("ts") >= F.lit(as_of - since)))
