"""Partitioned report tables, replaced as a whole.

Every run writes its report to a folder of its own,
``{root}/{start}_to_{end}/versions/{id}``, and publishes it once all sheets are
complete. Readers take the version of a period that was published last. So a
rerun replaces all of a period's earlier report, also where it has fewer
accounts or no rows at all, and a run that fails changes nothing for readers.
Earlier versions stay until someone removes them.

In a version, a sheet lies under
``{sheet}/scope=.../year=YYYY/month_dir=MM/period=...``. ``scope`` is
``organization_summary`` or an account id; year and month come from the report's
display end date (an end on the 1st moves back a day).
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfold.session import file_system

ORGANIZATION = "organization_summary"
PARTITIONS = ("scope", "year", "month_dir", "period")
FORMATS = ("parquet", "json", "csv")
# CSV keeps values exactly: Spark would otherwise trim spaces around values
# on write, and names such as a service with a trailing space must survive.
CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def directory_date(end: dt.date) -> dt.date:
    """Date giving the ``YYYY/MM`` folder: an end on the 1st moves back a day."""
    return end - dt.timedelta(days=1) if end.day == 1 else end


def period_label(start: dt.date, end: dt.date) -> str:
    return f"{start:%Y-%m-%d}_to_{end:%Y-%m-%d}"


def with_report_partitions(df: DataFrame, scope: Column | str, start: dt.date, end: dt.date) -> DataFrame:
    """Add the partition columns of one report period."""
    scope_c = F.lit(scope) if isinstance(scope, str) else scope
    shown = directory_date(end)
    return (df.withColumn("scope", scope_c)
              .withColumn("year", F.lit(f"{shown:%Y}"))
              .withColumn("month_dir", F.lit(f"{shown:%m}"))
              .withColumn("period", F.lit(period_label(start, end))))


def write_partitioned(df: DataFrame, path: str, partitions=PARTITIONS, fmt: str = "parquet",
                      cluster_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` partitioned, replacing only the partitions it holds.

    ``cluster_by`` first gathers rows of equal keys into one task, so a
    report with many small partitions (one per account) gets one file per
    partition instead of one per task and partition.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}")
    if cluster_by:
        # An explicit count keeps adaptive execution from merging the write
        # into one task that would open every partition's file in turn.
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartition(tasks, *cluster_by)
    writer = (df.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(*partitions))
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    writer.format(fmt).save(path)
    return path


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a partitioned table with its declared schema (partition columns as
    strings, so ids keep their leading zeros)."""
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    return reader.load(path)


def partition_schema(data: T.StructType) -> T.StructType:
    """Data schema followed by the four string partition columns."""
    return T.StructType(list(data.fields) + [T.StructField(p, T.StringType()) for p in PARTITIONS])


class ReportVersion:
    """One run's report of the period ``[start, end)``, and its sheets."""

    def __init__(self, spark: SparkSession, root: str, start: dt.date, end: dt.date, name: str | None = None, fmt: str = "parquet"):
        self.spark, self.start, self.end, self.fmt = spark, start, end, fmt
        self.name = name or uuid.uuid4().hex
        self.marks = f"{root}/{period_label(start, end)}/published"
        self.path = f"{root}/{period_label(start, end)}/versions/{self.name}"

    def write(self, tables: dict[str, DataFrame], scope: Column | str, parallel: int = 4) -> None:
        """Write named sheets. A per-row scope (one report per account) is
        clustered by scope first. Sheets are small and independent, so up to
        ``parallel`` of them are written as concurrent Spark jobs."""
        cluster = () if isinstance(scope, str) else ("scope",)

        def write(item: tuple[str, DataFrame]) -> None:
            sheet, table = item
            write_partitioned(with_report_partitions(table, scope, self.start, self.end), f"{self.path}/{sheet}",
                              fmt=self.fmt, cluster_by=cluster)

        with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
            list(pool.map(write, tables.items()))

    def read(self, sheet: str, data: T.StructType) -> DataFrame:
        """A sheet with its partition columns. ``data`` is its declared schema
        without them, so that ids keep their leading zeros."""
        return read_partitioned(self.spark, f"{self.path}/{sheet}", partition_schema(data), self.fmt)

    def publish(self) -> None:
        """Make this version the one that readers find. The new, empty file's
        name says all, so readers never meet a half-written pointer."""
        fs, path = file_system(self.spark, f"{self.marks}/{time.time_ns():020d}-{self.name}")
        fs.create(path, False).close()


def published_version(spark: SparkSession, root: str, start: dt.date, end: dt.date, fmt: str = "parquet") -> ReportVersion | None:
    """The version of a period's report that was published last, if any."""
    version = ReportVersion(spark, root, start, end, fmt=fmt)
    fs, marks = file_system(spark, version.marks)
    if not fs.exists(marks):
        return None
    last = max(status.getPath().getName() for status in fs.listStatus(marks))
    return ReportVersion(spark, root, start, end, last.split("-", 1)[1], fmt)


def stage(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to ``path`` and return it read back with its schema: a cut
    in the lineage, so later writes and reads reuse the work done once."""
    schema = df.schema
    df.write.mode("overwrite").format(fmt).save(path)
    return df.sparkSession.read.schema(schema).format(fmt).load(path)
