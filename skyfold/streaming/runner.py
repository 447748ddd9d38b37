"""Running a stream to completion over what has arrived, and reading its
output back.

Every job keeps its progress in a checkpoint under its output folder, so a
restart resumes where it stopped: the file sink and the idempotent
per-batch writes below neither lose nor repeat rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.functions.dates import utc_date
from skyfold.session import file_system, job_dir


def output_root(spark: SparkSession, job: str, output_dir: str | None) -> str:
    """The job's folder: the given one (resumable), else a new one per run."""
    return output_dir or job_dir(spark, job, fresh=True)


def run_to_files(stream: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str] = (),
                 fmt: str = "parquet", once: bool = True) -> None:
    """Append a stream to a file sink (exactly once) and, with ``once``,
    process everything available and stop."""
    writer = (stream.writeStream.format(fmt).outputMode("append")
                    .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    _start(writer, once)


def run_batches(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
                output_mode: str = "append", once: bool = True) -> None:
    """Hand each micro-batch to ``handler(batch, batch_id)``. Handlers write
    idempotently per batch id, so a batch replayed after a failure replaces
    its own output."""
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
                    .foreachBatch(handler))
    _start(writer, once)


def _start(writer, once: bool) -> None:
    if once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if once:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def write_batch(batch: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch under ``batch_id=N``, replacing an earlier
    attempt of the same batch."""
    (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
          .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
          .partitionBy(*partition_by, "batch_id").parquet(path))


def run_new_events(stream: DataFrame, root: str, handler: Callable[[DataFrame, int], None], key: str = "event_id",
                   ts: str = "ts", once: bool = True) -> None:
    """Hand each micro-batch's events to ``handler``, every event once however
    late a copy of it comes.

    The ids seen are kept in files by event day, not in the stream's state. A copy
    has its event's time, so a batch only reads the ids of the days it holds.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        events = batch.dropDuplicates([key]).withColumn("_day", F.coalesce(utc_date(ts).cast("string"), F.lit("none"))).persist()
        ids = events.select(F.col(key).cast("long").alias("_id"), "_day")
        days = [r["_day"] for r in ids.select("_day").distinct().collect()]
        write_batch(ids.hint("rebalance", "_day"), f"{root}/seen", batch_id, ("_day",))
        seen = (spark.read.schema("_id long, _day string, batch_id long").parquet(f"{root}/seen")
                .where(F.col("_day").isin(days) & (F.col("batch_id") < batch_id)).select("_id", "_day"))
        new = events.join(seen, (events["_day"] == seen["_day"]) & (events[key] == seen["_id"]), "left_anti").drop("_day")
        handler(new, batch_id)
        events.unpersist()

    run_batches(stream, f"{root}/checkpoint", handle, once=once)


def new_events_to_files(stream: DataFrame, root: str, name: str, transform: Callable[[DataFrame], DataFrame],
                        partition_by: Sequence[str] = (), ts: str = "ts") -> DataFrame:
    """Write what ``transform`` makes of every new event under ``{root}/{name}``
    and return it read back."""
    schema = transform(stream).schema
    store, path = file_system(stream.sparkSession, f"{root}/{name}")
    store.mkdirs(path)  # a stream without events writes nothing
    run_new_events(stream, root, lambda new, batch_id: write_batch(transform(new), f"{root}/{name}", batch_id, partition_by), ts=ts)
    return stream.sparkSession.read.schema(schema).parquet(f"{root}/{name}").select(schema.names)


def dedupe(df: DataFrame, key: str) -> DataFrame:
    """Count redelivered copies once, however late they come. The stream keeps
    every key seen in its state store, so no event is ever taken for a copy
    because of its age."""
    return df.dropDuplicates([key])
