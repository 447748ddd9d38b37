"""Declared schemas and readers for the delivered tables.

Every table is read with its schema stated here, never inferred, so that ids
keep their leading zeros, money stays exact ``decimal(28,10)`` and a changed
export fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(28, 10)
TAGS = T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
]))


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "accounts": _schema(
        ("account_id", T.StringType()), ("account_name", T.StringType()),
        ("status", T.StringType()), ("org_unit", T.StringType()),
        ("joined_at", T.TimestampType())),
    "cost_lines": _schema(
        ("line_id", T.LongType()), ("account_id", T.StringType()),
        ("line_type", T.StringType()), ("service", T.StringType()),
        ("usage_type", T.StringType()), ("usage_start", T.TimestampType()),
        ("usage_end", T.TimestampType()), ("billed_at", T.TimestampType()),
        ("usage_quantity", MONEY), ("pricing_unit", T.StringType()),
        ("unblended_cost", MONEY), ("amortized_cost", MONEY),
        ("currency", T.StringType()), ("resource_id", T.StringType()),
        ("tags", TAGS)),
    "cost_responses": _schema(
        ("request_id", T.LongType()), ("page", T.IntegerType()),
        ("request_kind", T.StringType()), ("account_id", T.StringType()),
        ("period_start", T.DateType()), ("period_end", T.DateType()),
        ("fetched_at", T.TimestampType()), ("body", T.StringType())),
    "objects": _schema(
        ("key", T.StringType()), ("bucket", T.StringType()),
        ("size_bytes", T.LongType()), ("last_modified", T.TimestampType()),
        ("content", T.BinaryType())),
    "requests": _schema(
        ("request_id", T.LongType()), ("ts", T.TimestampType()),
        ("method", T.StringType()), ("path", T.StringType()),
        ("source_ip", T.StringType()), ("user_agent", T.StringType())),
    "socket_events": _schema(
        ("event_id", T.LongType()), ("socket_id", T.StringType()),
        ("ts", T.TimestampType()), ("kind", T.StringType()),
        ("transport", T.StringType()), ("queue", T.StringType()),
        ("body", T.StringType()), ("reason", T.StringType())),
    "probes": _schema(
        ("probe_id", T.LongType()), ("target", T.StringType()),
        ("ts", T.TimestampType()), ("http_status", T.IntegerType()),
        ("latency_s", T.DoubleType())),
    "log_records": _schema(
        ("event_id", T.LongType()), ("log_group", T.StringType()),
        ("log_stream", T.StringType()), ("ts", T.TimestampType()),
        ("ingested_at", T.TimestampType()), ("message", T.StringType())),
    "deployments": _schema(
        ("request_id", T.LongType()), ("requested_at", T.TimestampType()),
        ("resource_name", T.StringType()), ("service", T.StringType()),
        ("environment", T.StringType()), ("git_ref", T.StringType()),
        ("docker_tag", T.StringType()), ("parameters", T.StringType())),
    "ci_events": _schema(
        ("event_id", T.LongType()), ("received_at", T.TimestampType()),
        ("event", T.StringType()), ("action", T.StringType()),
        ("ref", T.StringType()), ("base_ref", T.StringType()),
        ("environment", T.StringType()), ("repository", T.StringType()),
        ("head_sha", T.StringType())),
    "images": _schema(
        ("digest", T.StringType()), ("repository", T.StringType()),
        ("tags", T.ArrayType(T.StringType())), ("pushed_at", T.TimestampType()),
        ("size_bytes", T.LongType())),
    "resources": _schema(
        ("resource_arn", T.StringType()), ("kind", T.StringType()),
        ("name", T.StringType()), ("state", T.StringType()),
        ("private_ip", T.StringType()), ("parent_arn", T.StringType()),
        ("protocol", T.StringType()), ("position", T.LongType()),
        ("tags", TAGS), ("outputs", TAGS), ("captured_at", T.TimestampType())),
}

#: Later deliveries of the export have its columns.
SCHEMAS["cost_restatements"] = SCHEMAS["cost_lines"]


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (``{root}/{name}.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one delivered table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_table_stream(spark: SparkSession, root: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a stream with its declared schema.

    A table stored as a folder is followed as new files land in it; a table
    stored as one file is picked out of its parent folder by name. Files are
    taken oldest first, so the stream sees the export in delivery order.
    """
    path = table_path(root, name)
    reader = (spark.readStream.schema(SCHEMAS[name])
              .option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def copies_once(df: DataFrame, *columns: str) -> DataFrame:
    """Drop redelivered copies of a table whose rows sharing an id are
    identical (the export promises this for requests, events, probes and log
    records). A distinct over just the needed columns is then exact, plans as
    a hash aggregate that combines map-side, and needs no sort."""
    return (df.select(*columns) if columns else df).distinct()
