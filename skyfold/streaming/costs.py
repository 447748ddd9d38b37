"""Monthly cost per account and service kept current as billing lines stream
in, restatements included.

A streaming aggregation keyed by ``line_id`` keeps every version of a line
in the state store (usually one or two), each tagged with the time of the
micro-batch it arrived in. For every line a batch touches, the current
version is the one with the latest ``billed_at``, and the version that was
current before the batch is the latest among those that arrived earlier. The
batch emits a retraction of the old version's cell and an insertion into the
new one, so a superseded version counts nowhere and a late line counts in its
usage month. Each micro-batch folds its deltas into the previous monthly table
and writes the result as a new version; replaying a batch rewrites the same
version. Everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfold.functions.money import SUM_TYPE, money_sum, negate, zero
from skyfold.operators.lines import with_usage_month
from skyfold.sources.tables import read_table_stream
from skyfold.streaming.runner import output_root, run_batches

DELTAS = T.StructType([
    T.StructField("account_id", T.StringType()), T.StructField("month", T.StringType()),
    T.StructField("service", T.StringType()), T.StructField("unblended_cost", SUM_TYPE),
    T.StructField("amortized_cost", SUM_TYPE), T.StructField("lines", T.LongType()),
])
MONTHLY_COLUMNS = [f.name for f in DELTAS.fields]


def line_versions(lines: DataFrame) -> DataFrame:
    """Every version of each line with its arrival time (stream: the
    micro-batch time, stored in the offset log so a replay sees the same)."""
    version = F.struct(F.col("billed_at"), F.col("arrived"), F.col("account_id"),
                       F.col("month"), F.col("service"), F.col("unblended_cost"), F.col("amortized_cost"))
    return (with_usage_month(lines)
            .withColumn("arrived", F.current_timestamp())
            .groupBy("line_id")
            .agg(F.collect_list(version).alias("versions")))


def _cell(v: Column, sign: int) -> Column:
    def amount(c: str) -> Column:
        value = F.coalesce(v[c].cast(SUM_TYPE), zero())
        return value if sign > 0 else negate(value)
    return F.struct(v["account_id"].alias("account_id"), v["month"].alias("month"), v["service"].alias("service"),
                    amount("unblended_cost").alias("unblended_cost"),
                    amount("amortized_cost").alias("amortized_cost"), F.lit(sign).cast("long").alias("lines"))


def version_deltas(touched: DataFrame) -> DataFrame:
    """Signed cell deltas of the lines a batch touched (``line_id,
    versions``): ``+current``, and ``-previous`` when an earlier batch had
    counted another version."""
    versions = F.col("versions")
    now = F.array_max(F.transform(versions, lambda v: v["arrived"]))
    current = F.array_max(versions)
    earlier = F.array_max(F.filter(versions, lambda v: v["arrived"] < now))
    changed = earlier.isNull() | (earlier["billed_at"] != current["billed_at"])
    cells = F.when(earlier.isNull(), F.array(_cell(current, 1))) \
             .otherwise(F.array(_cell(earlier, -1), _cell(current, 1)))
    return (touched.where(changed)
                   .select(F.explode(cells).alias("d"))
                   .select("d.*"))


def fold_deltas(monthly: DataFrame | None, deltas: DataFrame) -> DataFrame:
    """Add deltas to a monthly table; cells left without lines disappear."""
    parts = deltas if monthly is None else monthly.select(*MONTHLY_COLUMNS).unionByName(deltas)
    return (parts.groupBy("account_id", "month", "service")
                 .agg(money_sum("unblended_cost").alias("unblended_cost"),
                      money_sum("amortized_cost").alias("amortized_cost"),
                      F.sum("lines").cast("long").alias("lines"))
                 .where(F.col("lines") > 0))


def cost_lines_stream_monthly(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the billing export and keep the monthly table current; returns
    the latest version of the table.

    Each table version records the time of the batch that wrote it; a batch
    whose time does not come after the previous version's stops the stream
    rather than miss a retraction.
    """
    root = output_root(spark, "cost_lines_stream_monthly", output_dir)
    table = f"{root}/monthly"
    schema = T.StructType(DELTAS.fields + [T.StructField("batch_time", T.TimestampType()),
                                           T.StructField("batch_id", T.LongType())])
    lines = read_table_stream(spark, tables_dir, "cost_lines", max_files_per_trigger)

    def previous(batch_id: int) -> DataFrame | None:
        try:
            versions = spark.read.schema(schema).parquet(table)
            last = versions.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        return None if last is None else versions.where(F.col("batch_id") == last)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        now = batch.select(F.max(F.array_max(F.transform("versions", lambda v: v["arrived"])))).first()[0]
        if now is None:
            batch.unpersist()
            return
        before = previous(batch_id)
        if before is not None:
            last_time = before.select(F.max("batch_time")).first()[0]
            if last_time is not None and last_time >= now:
                raise RuntimeError(f"micro-batch {batch_id} has the time of an earlier batch ({now})")
        folded = fold_deltas(before, version_deltas(batch))
        (folded.withColumn("batch_time", F.lit(now)).withColumn("batch_id", F.lit(batch_id).cast("long"))
               .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy("batch_id").parquet(table))
        batch.unpersist()

    run_batches(line_versions(lines), f"{root}/checkpoint", handle, output_mode="update")
    versions = spark.read.schema(schema).parquet(table)
    last = versions.agg(F.max("batch_id")).first()[0]
    return versions.where(F.col("batch_id") == last).select(*MONTHLY_COLUMNS)


MONTHLY_CURRENT_COST_SQL = """
WITH current_lines AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY billed_at DESC) AS rn
                   FROM cost_lines) WHERE rn = 1
)
SELECT account_id, strftime(CAST(timezone('UTC', usage_start) AS DATE), '%Y-%m') AS month, service,
       COALESCE(SUM(unblended_cost), 0)::DECIMAL(38,10) AS unblended_cost,
       COALESCE(SUM(amortized_cost), 0)::DECIMAL(38,10) AS amortized_cost, COUNT(*) AS lines
FROM current_lines GROUP BY 1, 2, 3"""
