"""The file download service applied to request logs in bulk."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.functions import paths
from skyfold.functions.dates import utc_hour
from skyfold.operators.rules import ALLOWED_RANGES, ip_policy


KEY_MODES = {
    "plain": paths.plain_key,
    "strip_prefix": paths.strip_prefix_key,
    "decoded": paths.decoded_key,
    "project": paths.project_key,
}


def _resolved(requests: DataFrame, allowed_ranges: Sequence[str], mode: str = "decoded") -> DataFrame:
    allowed, _ = ip_policy(F.col("source_ip"), allowed_ranges)
    key = KEY_MODES[mode](F.col("path"))
    lookup = F.when(allowed & (key != ""), key)
    return requests.withColumn("_allowed", allowed).withColumn("object_key", key).withColumn("_lookup", lookup)


def _lookup(reqs: DataFrame, objs: DataFrame) -> DataFrame:
    """Left lookup of objects by ``_lookup`` key.

    Requests without a key (denied or empty) would all hash to one shuffle
    partition. They are salted instead: the join key becomes the request id
    with a ``salted`` flag that no object row carries, so they spread evenly
    and can never match, in one pass over the requests.
    """
    salted = F.col("_lookup").isNull()
    left = (reqs.withColumn("_salted", salted)
                .withColumn("_join_key", F.coalesce(F.col("_lookup"), F.col("request_id").cast("string"))))
    right = objs.withColumn("_obj_salted", F.lit(False))
    cond = (left["_join_key"] == right["_key"]) & (left["_salted"] == right["_obj_salted"])
    return left.join(right, cond, "left").drop("_salted", "_join_key", "_obj_salted")


def _status(found) -> F.Column:
    return (F.when(~F.col("_allowed"), F.lit(403))
             .when(F.col("object_key").isNull() | (F.col("object_key") == ""), F.lit(400))
             .when(~found, F.lit(404))
             .otherwise(F.lit(200)))


def download_responses(requests: DataFrame, objects: DataFrame,
                       allowed_ranges: Sequence[str] = ALLOWED_RANGES, mode: str = "decoded") -> DataFrame:
    """Status, headers and base64 body of each request.

    403 when the source address is not allowed, 400 for an empty key (or, in
    ``project`` mode, a path with too few segments), 404 when no object has
    the key, else 200 with file name, content type (PEM for ``.pem``, else CA
    certificate), attachment disposition and body. ``mode`` picks the path
    convention of :data:`KEY_MODES`.

    Bodies are encoded once per object before the join, not once per request.
    Only allowed, non-empty keys take part in the lookup; a very popular
    object is a hot join key, which adaptive execution splits across tasks.
    """
    reqs = _resolved(requests, allowed_ranges, mode)
    objs = objects.select(F.col("key").alias("_key"), paths.base64_one_line(F.col("content")).alias("_body"))
    joined = _lookup(reqs, objs)
    status = _status(F.col("_key").isNotNull())
    ok = status == 200
    name = paths.file_name(F.col("object_key"))
    return joined.select(
        "request_id", status.alias("status"), "object_key",
        F.when(ok, name).alias("file_name"),
        F.when(ok, paths.pem_rule_type(name)).alias("content_type"),
        F.when(ok, paths.disposition(name)).alias("disposition"),
        F.when(ok, F.col("_body")).alias("body"))


def download_outcomes_hourly(requests: DataFrame, objects: DataFrame,
                             allowed_ranges: Sequence[str] = ALLOWED_RANGES) -> DataFrame:
    """Requests and served bytes per UTC hour and status. Only object keys and
    sizes take part in the lookup, so no object body is read."""
    reqs = _resolved(requests, allowed_ranges)
    objs = objects.select(F.col("key").alias("_key"), F.col("size_bytes").alias("_size"))
    joined = _lookup(reqs, objs)
    status = _status(F.col("_key").isNotNull())
    hour = utc_hour("ts")
    return (joined.select(hour.alias("hour"), status.alias("status"),
                          F.when(status == 200, F.col("_size")).otherwise(F.lit(0)).alias("_bytes"))
                  .groupBy("hour", "status")
                  .agg(F.count(F.lit(1)).alias("requests"), F.sum("_bytes").cast("long").alias("bytes")))


def request_object_keys(requests: DataFrame, root: str = paths.PROJECT_ROOT) -> DataFrame:
    """The object key of each path under the four path conventions."""
    p = F.col("path")
    project = paths.project_key(p, root)
    return requests.select(
        "request_id", "path",
        paths.plain_key(p).alias("plain_key"),
        paths.strip_prefix_key(p).alias("strip_prefix_key"),
        paths.decoded_key(p).alias("decoded_key"),
        project.alias("project_key"),
        F.when(project.isNotNull(), F.lit(200)).otherwise(F.lit(400)).alias("project_status"))


def classify_content_types(objects: DataFrame) -> DataFrame:
    """File name, the three content-type rules and both dispositions."""
    name = paths.file_name(F.col("key"))
    return objects.select(
        "key", name.alias("file_name"),
        F.lit(paths.CA_CERT_TYPE).alias("ca_rule_type"),
        paths.pem_rule_type(name).alias("pem_rule_type"),
        paths.extension_rule_type(name).alias("extension_rule_type"),
        paths.disposition(name, "attachment").alias("attachment"),
        paths.disposition(name, "inline").alias("inline"))
