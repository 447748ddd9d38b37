"""Mixing sources to target weights by temperature.

Every source's share of the tokens is raised to an exponent and normalised:
1 keeps the corpus as it is, 0 weighs all sources alike. The exponent is found
by bisection, as the flattest mixture within a limit on repetition, or the one
with a wanted entropy. The weights become token budgets, and each budget is met
by whole passes over the source plus a part of one more. A pass is a permutation
of the source's blocks and of the documents in them, so no task ever orders a
whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfold.llm.common import written

#: How often a source may be repeated at most.
REPEATS = 4.0
#: Tokens of a block, about.
BLOCK_TOKENS = 4_000_000
_STEPS = 40


def count_words(text: Column) -> Column:
    """Words of a text: the tokens that budgets count here."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def source_weights(tokens: DataFrame, repeats: float = REPEATS, entropy: float | None = None, keep_all: bool = False) -> DataFrame:
    """``source``, ``tokens``, ``weight`` for a table of ``source``, ``tokens``.

    Without ``entropy``, the smallest exponent at which no source is repeated
    more than ``repeats`` times in a corpus of the same size; with it (0 to 1,
    as a share of the highest possible), the exponent that gives this entropy
    or the nearest one between 0 and 1. With ``keep_all``, repeats count against
    the source that is repeated least. The table has one row per source.
    """
    all_of = F.sum("tokens").over(Window.partitionBy())
    shares = tokens.where("tokens > 0").withColumn("share", F.col("tokens") / all_of)

    def total(exponent: Column) -> Column:
        return F.aggregate("shares", F.lit(0.0), lambda a, s: a + F.pow(s, exponent))

    def too_flat(exponent: Column) -> Column:
        if entropy is None:  # the rarest source is repeated most
            least = F.pow(F.array_max("shares"), exponent - 1) if keep_all else total(exponent)
            return F.pow(F.array_min("shares"), exponent - 1) / least > repeats
        whole = total(exponent)
        bits = F.aggregate("shares", F.lit(0.0), lambda a, s: a - F.pow(s, exponent) / whole * F.ln(F.pow(s, exponent) / whole))
        return bits > entropy * F.ln(F.size("shares").cast("double"))

    def halve(bounds: Column, _: Column) -> Column:
        middle = (bounds["low"] + bounds["high"]) / 2
        return F.when(too_flat(middle), F.struct(middle.alias("low"), bounds["high"].alias("high"))).otherwise(
            F.struct(bounds["low"].alias("low"), middle.alias("high")))

    start = F.struct(F.lit(0.0).alias("low"), F.lit(1.0).alias("high"))
    found = F.when(~too_flat(F.lit(0.0)), F.lit(0.0)).otherwise(F.aggregate(F.sequence(F.lit(1), F.lit(_STEPS)), start, halve)["high"])
    exponent = shares.agg(F.sort_array(F.collect_list("share")).alias("shares")).select(found.alias("exponent"))
    power = F.pow("share", "exponent")
    return (shares.crossJoin(F.broadcast(exponent))  # one row
            .select("source", "tokens", (power / F.sum(power).over(Window.partitionBy())).alias("weight")))


def mix_sources(docs: DataFrame, repeats: float = REPEATS, entropy: float | None = None, budget: int | None = None,
                keep_all: bool = False, block_tokens: int = BLOCK_TOKENS, seed: int = 0) -> DataFrame:
    """Deal out documents (``doc_id``, ``text``, ``source``) so that sources have
    their target weights in ``budget`` tokens (default: as many as there are;
    with ``keep_all``: as many as it takes to leave no document out).

    Returns ``doc_id``, ``source``, ``pass`` (from 0), ``tokens`` and
    ``position``, the share of its source's budget that comes before the
    document: in this order all sources stay mixed throughout. The document on
    which a budget ends is still included. Null sources count as '', null texts
    have no tokens; documents without tokens come once, at the place their hash
    gives them. Repeated rows are dealt out like any others.
    """
    sized = written(docs.select(F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("source"),
                                count_words(F.col("text")).alias("tokens")), "sizes")
    weights = source_weights(sized.groupBy("source").agg(F.sum("tokens").alias("tokens")), repeats, entropy, keep_all)
    needed = F.max(F.col("tokens") / F.col("weight")) if keep_all else F.sum("tokens")
    whole = F.lit(budget) if budget else needed.over(Window.partitionBy())
    plan = weights.select("source", F.ceil(F.col("tokens") / block_tokens).alias("n_blocks"), (F.col("weight") * whole).alias("budget"),
                          (F.col("weight") * whole / F.col("tokens")).alias("passes"))
    plan = written(plan, "budgets")

    # Blocks in the order of each pass, with the tokens that come before them.
    block = F.pmod(F.xxhash64("doc_id", F.lit(seed)), "n_blocks")
    in_blocks = sized.where("tokens > 0").join(plan, "source").withColumn("block", block)
    blocks = (in_blocks.groupBy("source", "block").agg(F.sum("tokens").alias("block_tokens"), F.first("budget").alias("budget"), F.first("passes").alias("passes"))
              .withColumn("pass", F.explode(F.sequence(F.lit(0), F.ceil("passes").cast("int")))))
    turn = Window.partitionBy("source").orderBy("pass", F.xxhash64("block", "pass", F.lit(seed)), "block")
    blocks = (blocks.withColumn("before", F.sum("block_tokens").over(turn.rowsBetween(Window.unboundedPreceding, 0)) - F.col("block_tokens"))
              .where("before < budget").select("source", "block", "pass", "before", "budget"))

    inside = (Window.partitionBy("source", "block", "pass").orderBy(F.xxhash64("doc_id", "pass", F.lit(seed + 1)), "doc_id")
              .rowsBetween(Window.unboundedPreceding, 0))
    dealt = (in_blocks.select("doc_id", "source", "block", "tokens").join(blocks, ["source", "block"])
             .withColumn("start", F.col("before") + F.sum("tokens").over(inside) - F.col("tokens")).where("start < budget")
             .select("doc_id", "source", "pass", "tokens", (F.col("start") / F.col("budget")).alias("position")))
    empty = sized.where("tokens = 0").select("doc_id", "source", F.lit(0).alias("pass"), "tokens",
                                            (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)).alias("position"))
    return dealt.unionAll(empty)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt out with sources as even as four repeats allow."""
    return mix_sources(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet"))
