"""Reading tables and cutting lineage for the operators of this package."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skyfold.session import job_dir, ship_package


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder; Python workers get this package first."""
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what a Python worker makes of
    one, and hands back at once, stays small however long the texts are."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared root and read it back.

    What follows then reads files that every executor can reach, so a lost
    executor costs a few tasks and never the work before this point.
    """
    spark = df.sparkSession
    path = job_dir(spark, f"llm/{name}", fresh=True)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
