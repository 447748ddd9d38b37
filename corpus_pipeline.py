"""From raw documents to packed training sequences.

Toxic documents go, one document of each group of near copies stays, personal
data is masked, sources are evened out by repeating the small ones, and the rest
is packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm.common import read, written
from skyfold.llm.mixing import mix_sources
from skyfold.llm.near_copies import near_copies
from skyfold.llm.packing import pack
from skyfold.llm.personal_data import fitted_finder, redact
from skyfold.llm.toxicity import fitted_model, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that a model fitted on the labels calls toxic."""
    model = fitted_model(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
    return without_toxic(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and
    one row of each id. Rows without an id can't be told apart and stay."""
    ids = near_copies(docs).where("doc_id is not null").groupBy("doc_id").agg(F.min("component_id").alias("first"), F.count("*").alias("n"))
    ids = written(ids.where("first < doc_id or n > 1"), "found_copies")
    kept = docs.join(ids.where("first < doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    repeated = ids.where("first = doc_id").select("doc_id")
    return (kept.join(repeated, "doc_id", "left_anti").select(docs.columns)
            .unionAll(kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in texts by its kind."""
    return redact(docs, fitted_finder(docs)).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def repeat_small_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document at least once, those of small sources as often as it takes to
    even out the sources, within the mixing's own limit on repeats."""
    dealt = mix_sources(docs, keep_all=True)  # pass 0 holds every row
    again = (dealt.groupBy(F.col("doc_id").alias("id")).agg(F.floor(F.count_if(F.col("pass") > 0) / F.count_if(F.col("pass") == 0)).alias("again"))
             .where("again > 0"))
    times = F.sequence(F.lit(0), F.coalesce("again", F.lit(0)).cast("int"))
    return docs.join(again, docs["doc_id"].eqNullSafe(F.col("id")), "left").withColumn("id", F.explode(times)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents in sequences of equal length."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("source mixing", repeat_small_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in a row over the documents of a folder, each written once."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, tables_dir)
