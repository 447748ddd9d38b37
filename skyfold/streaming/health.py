"""Target health from probe results.

A probe passes when it returns HTTP 200 within 5 seconds; anything else,
a timeout included, is a failure. A target starts ``initial``, turns
``healthy`` at its second consecutive pass and ``unhealthy`` at its third
consecutive failure, and each change is reported once.

The stream stores probes by day, and for each target and day a short summary:
its runs of equal outcomes. A micro-batch reads only the days that it adds probes
to, and finds the changes from the summaries. So a late probe counts at its own
time, and a long history costs a batch next to nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfold.sources.tables import read_table_stream
from skyfold.streaming.runner import output_root, run_batches, write_batch

HEALTHY_AFTER = 2
UNHEALTHY_AFTER = 3
MAX_LATENCY_S = 5.0

PROBES = "target string, ts timestamp, probe_id long, http_status int, latency_s double, day long, batch_id long"
RUNS = ("target string, day long, piece long, ok boolean, length long, first array<struct<ts:timestamp,probe_id:long>>, "
        "batch_id long")
CHANGES = "target string, ts timestamp, probe_id long, state string, batch_id long"


def passed(http_status: Column, latency_s: Column, max_latency: float = MAX_LATENCY_S) -> Column:
    return F.coalesce((http_status == 200) & (latency_s <= max_latency), F.lit(False))


def _day(ts: str = "ts") -> Column:
    return F.floor(F.unix_micros(ts) / 86_400_000_000)


def daily_runs(probes: DataFrame, healthy_after: int = HEALTHY_AFTER, unhealthy_after: int = UNHEALTHY_AFTER) -> DataFrame:
    """Each target's runs of equal outcomes by day: their length and their first
    probes, as many as a change of state can need."""
    scored = probes.select("target", "ts", "probe_id", _day().alias("day"),
                           passed(F.col("http_status"), F.col("latency_s")).alias("ok"))
    in_day = Window.partitionBy("target", "day").orderBy("ts", "probe_id")
    in_piece = Window.partitionBy("target", "day", "piece").orderBy("ts", "probe_id")
    changed = F.coalesce(F.col("ok") != F.lag("ok").over(in_day), F.lit(True)).cast("int")
    place = F.when(F.col("pos") <= max(healthy_after, unhealthy_after), F.struct("ts", "probe_id"))
    return (scored.withColumn("changed", changed).withColumn("piece", F.sum("changed").over(in_day))
                    .withColumn("pos", F.row_number().over(in_piece))
                    .groupBy("target", "day", "piece", "ok")
                    .agg(F.count(F.lit(1)).alias("length"), F.sort_array(F.collect_list(place)).alias("first")))


def changes_of_runs(pieces: DataFrame, healthy_after: int = HEALTHY_AFTER, unhealthy_after: int = UNHEALTHY_AFTER) -> DataFrame:
    """State changes from :func:`daily_runs`, joined across days."""
    across = Window.partitionBy("target").orderBy("day", "piece")
    in_run = Window.partitionBy("target", "run").orderBy("day", "piece").rowsBetween(Window.unboundedPreceding, -1)
    need = F.when(F.col("ok"), F.lit(healthy_after)).otherwise(F.lit(unhealthy_after))
    continued = F.coalesce(F.col("ok") != F.lag("ok").over(across), F.lit(True)).cast("int")
    triggers = (pieces.withColumn("changed", continued).withColumn("run", F.sum("changed").over(across))
                      .withColumn("left", need - F.coalesce(F.sum("length").over(in_run), F.lit(0)))
                      .where("left > 0 and length >= left")
                      .withColumn("at", F.get("first", F.col("left").cast("int") - 1)))
    before = F.lag("ok").over(Window.partitionBy("target").orderBy("run"))
    return (triggers.withColumn("before", before).where("before is null or before <> ok")
                    .select("target", "at.ts", "at.probe_id", F.when(F.col("ok"), "healthy").otherwise("unhealthy").alias("state")))


def health_transitions(probes: DataFrame, healthy_after: int = HEALTHY_AFTER,
                       unhealthy_after: int = UNHEALTHY_AFTER) -> DataFrame:
    """State changes per target: ``target``, ``ts``, ``probe_id``, ``state``.

    Probes form runs of equal outcome. A run long enough to qualify changes the
    state unless the previous qualifying run had the same outcome; the change
    happens at the run's qualifying probe. Runs are first formed within each
    target's days and then joined across them, so the whole history of a busy
    target is never ordered in one task.
    """
    return changes_of_runs(daily_runs(probes, healthy_after, unhealthy_after), healthy_after, unhealthy_after)


def target_health_stream(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow probe results as a stream and record every health change.

    Each micro-batch adds its probes to ``probes``, writes the ``runs`` of the days
    it touched, and all changes of its targets to ``changes``; the latest batch of a
    target's day, and of a target, holds. Redelivered probes count once.
    """
    root = output_root(spark, "target_health_stream", output_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        added = batch.select("target", "ts", "probe_id", "http_status", "latency_s", _day().alias("day")).persist()
        touched = added.select("target", "day").distinct().persist()
        days = [r.day for r in touched.select("day").distinct().collect()]
        write_batch(added.hint("rebalance", "day"), f"{root}/probes", batch_id, ("day",))
        stored = session.read.schema(PROBES).parquet(f"{root}/probes").where(F.col("day").isin(days) & (F.col("batch_id") <= batch_id))
        probes = stored.join(touched, ["target", "day"], "left_semi").dropDuplicates(["probe_id"])
        write_batch(daily_runs(probes), f"{root}/runs", batch_id)

        runs = session.read.schema(RUNS).parquet(f"{root}/runs").where(F.col("batch_id") <= batch_id)
        targets = touched.select("target").distinct()
        runs = runs.join(targets, "target", "left_semi")
        newest = F.max("batch_id").over(Window.partitionBy("target", "day"))
        runs = runs.withColumn("newest", newest).where("batch_id = newest")
        # A target without changes keeps a row, which replaces its earlier ones.
        write_batch(targets.join(changes_of_runs(runs), "target", "left"), f"{root}/changes", batch_id)
        added.unpersist()
        touched.unpersist()

    run_batches(read_table_stream(spark, tables_dir, "probes", max_files_per_trigger), f"{root}/checkpoint", handle)
    changes = spark.read.schema(CHANGES).parquet(f"{root}/changes")
    latest = changes.groupBy("target").agg(F.max("batch_id").alias("batch_id"))
    return changes.join(latest, ["target", "batch_id"]).where("state is not null").select("target", "ts", "probe_id", "state")


def latency_percentiles(probes: DataFrame, percentages=(0.5, 0.95), accuracy: int = 10000) -> DataFrame:
    """Approximate latency percentiles per target with Spark's quantile
    sketch (rank error about ``1 / accuracy`` of the count), plus the exact
    count. Sketches merge map-side, so a hot target costs one sketch."""
    timed = probes.where(F.col("latency_s").isNotNull())
    q = F.percentile_approx("latency_s", list(percentages), accuracy)
    return (timed.groupBy("target")
                 .agg(F.count(F.lit(1)).alias("probes"), q.alias("_q"))
                 .select("target", "probes", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


HEALTH_CHANGES_SQL = """
WITH probes_once AS (SELECT DISTINCT ON (probe_id) * FROM probes),
scored AS (
    SELECT target, ts, probe_id, COALESCE(http_status = 200 AND latency_s <= 5, false) AS ok FROM probes_once
),
runs AS (
    SELECT *, SUM(CASE WHEN prev_ok IS NULL OR prev_ok <> ok THEN 1 ELSE 0 END)
               OVER (PARTITION BY target ORDER BY ts, probe_id) AS run
    FROM (SELECT *, lag(ok) OVER (PARTITION BY target ORDER BY ts, probe_id) AS prev_ok FROM scored)
),
triggers AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY target, run ORDER BY ts, probe_id) AS pos FROM runs)
    WHERE pos = CASE WHEN ok THEN 2 ELSE 3 END
),
changes AS (
    SELECT *, lag(ok) OVER (PARTITION BY target ORDER BY run) AS prev_trigger FROM triggers
)
SELECT target, ts, probe_id, CASE WHEN ok THEN 'healthy' ELSE 'unhealthy' END AS state
FROM changes WHERE prev_trigger IS NULL OR prev_trigger <> ok"""
