"""Lookups over the cloud inventory snapshot: resources by tag, balancer
listeners per domain, stack outputs and the stack each resource belongs to."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def has_tag(tags: Column, key: str, value: str | None = None) -> Column:
    """Some tag has exactly this key (and value); both on the same tag."""
    if value is None:
        return F.coalesce(F.exists(tags, lambda t: t["key"] == F.lit(key)), F.lit(False))
    return F.coalesce(F.exists(tags, lambda t: (t["key"] == F.lit(key)) & (t["value"] == F.lit(value))),
                      F.lit(False))


def stacks_by_tag(resources: DataFrame, key: str, value: str) -> DataFrame:
    """Stacks carrying a tag whose key and value both match exactly."""
    return (resources.where((F.col("kind") == "stack") & has_tag(F.col("tags"), key, value))
                     .select("resource_arn", "name"))


def running_instances_by_tag(resources: DataFrame, project: str, key: str = "Project",
                             state: str = "running") -> DataFrame:
    """Running instances (state compared exactly) of one project tag value."""
    return (resources.where((F.col("kind") == "instance") & (F.col("state") == state)
                            & has_tag(F.col("tags"), key, project))
                     .select("resource_arn", "private_ip"))


def https_listeners_by_tag(resources: DataFrame, extra_domains: Sequence[str] = (), tag_key: str = "Domain_name",
                           protocol: str = "HTTPS") -> DataFrame:
    """For each domain, the first balancer (smallest listing position) tagged
    with it, and that balancer's listeners of ``protocol``.

    Later balancers with the same domain are ignored even when the first has
    no such listener. Outcomes: ``found``, ``no_https_listener`` or
    ``no_balancer`` (for requested domains no balancer carries).
    """
    tagged = (resources.where(F.col("kind") == "load_balancer")
                       .select("resource_arn", "position", F.explode("tags").alias("tag"))
                       .where((F.col("tag.key") == tag_key) & F.col("tag.value").isNotNull())
                       .select(F.col("tag.value").alias("domain"), "resource_arn", "position"))
    first = tagged.groupBy("domain").agg(F.min_by("resource_arn", "position").alias("balancer_arn"))
    if extra_domains:
        wanted = resources.sparkSession.createDataFrame([(d,) for d in extra_domains], "domain string")
        first = first.join(wanted, "domain", "full")
    listeners = (resources.where((F.col("kind") == "listener") & (F.col("protocol") == protocol))
                          .select(F.col("parent_arn").alias("balancer_arn"), F.col("resource_arn").alias("listener_arn")))
    joined = first.join(listeners, "balancer_arn", "left")
    outcome = (F.when(F.col("balancer_arn").isNull(), F.lit("no_balancer"))
                .when(F.col("listener_arn").isNull(), F.lit("no_https_listener"))
                .otherwise(F.lit("found")))
    return joined.select("domain", "balancer_arn", "listener_arn", outcome.alias("outcome"))


def resolve_stack_outputs(resources: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """One row per stack and wanted output key: the value of the first output
    with that key, and ``ok``, ``empty`` or ``missing``."""
    stacks = resources.where(F.col("kind") == "stack")
    keyed = stacks.select("resource_arn", "outputs",
                          F.explode(F.array(*[F.lit(k) for k in wanted])).alias("output_key"))
    match = F.filter(F.col("outputs"), lambda o: o["key"] == F.col("output_key"))
    value = F.get(match, 0)["value"]
    status = (F.when(value.isNull(), F.lit("missing"))
               .when(value == "", F.lit("empty"))
               .otherwise(F.lit("ok")))
    return keyed.select("resource_arn", "output_key", value.alias("value"), status.alias("status"))


def salted_left_join(left: DataFrame, right: DataFrame, key: str, right_key: str, unique: str) -> DataFrame:
    """``left`` left-joined to ``right`` on ``key == right_key``. Rows with a
    null key (roots, resolved resources) would all hash to one partition; they
    join on their own ``unique`` value with a flag no right row carries, so
    they spread evenly and match nothing."""
    salted = F.col(key).isNull()
    l2 = left.withColumn("_salted", salted).withColumn("_jk", F.coalesce(F.col(key), F.col(unique)))
    r2 = right.withColumn("_r_salted", F.lit(False))
    cond = (l2["_jk"] == r2[right_key]) & (l2["_salted"] == r2["_r_salted"])
    return l2.join(r2, cond, "left").drop("_salted", "_jk", "_r_salted")


STATE = T.StructType([
    T.StructField("resource_arn", T.StringType()), T.StructField("anc", T.StringType()),
    T.StructField("dist", T.IntegerType()), T.StructField("root_arn", T.StringType()),
    T.StructField("depth", T.IntegerType()),
])


def resource_root_stack(resources: DataFrame, work_dir: str) -> DataFrame:
    """The top-level resource reached from each resource by parent links.

    Pointer jumping: every round each unresolved resource either adopts the
    root of the resource it points at (when that one is resolved) or jumps to
    that resource's pointer, doubling the distance covered. A chain of depth
    ``d`` resolves in about ``log2(d)`` rounds; a round that resolves nothing
    leaves only resources caught in a cycle, whose root and depth are null.
    Each round's state is written under ``work_dir`` to cut the lineage.
    """
    spark = resources.sparkSession
    nodes = resources.select("resource_arn", "kind", "parent_arn")
    known = nodes.select(F.col("resource_arn").alias("_p"))
    linked = salted_left_join(nodes, known, "parent_arn", "_p", "resource_arn")
    terminal = F.col("_p").isNull()
    state = linked.select(
        "resource_arn",
        F.when(terminal, F.lit(None).cast("string")).otherwise(F.col("parent_arn")).alias("anc"),
        F.when(terminal, F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        F.when(terminal, F.col("resource_arn")).alias("root_arn"),
        F.when(terminal, F.lit(0)).alias("depth"))
    round_no = 0
    path = f"{work_dir}/round-{round_no}"
    state.write.mode("overwrite").parquet(path)
    state = spark.read.schema(STATE).parquet(path)
    pending = state.where(F.col("root_arn").isNull()).count()
    while pending:
        m = state.select(*[F.col(c).alias(f"m_{c}") for c in ("resource_arn", "anc", "dist", "root_arn", "depth")])
        step = salted_left_join(state, m, "anc", "m_resource_arn", "resource_arn")
        resolved_now = F.col("root_arn").isNull() & F.col("m_root_arn").isNotNull()
        still = F.col("root_arn").isNull() & F.col("m_root_arn").isNull()
        nxt = step.select(
            "resource_arn",
            F.when(still, F.col("m_anc")).alias("anc"),
            F.when(still, F.col("dist") + F.col("m_dist")).otherwise(F.col("dist")).alias("dist"),
            F.when(resolved_now, F.col("m_root_arn")).otherwise(F.col("root_arn")).alias("root_arn"),
            F.when(resolved_now, F.col("dist") + F.col("m_depth")).otherwise(F.col("depth")).cast("int").alias("depth"))
        round_no += 1
        path = f"{work_dir}/round-{round_no}"
        nxt.write.mode("overwrite").parquet(path)
        state = spark.read.schema(STATE).parquet(path)
        now = state.where(F.col("root_arn").isNull()).count()
        if now == pending:
            break
        pending = now
    return nodes.select("resource_arn", "kind").join(state.select("resource_arn", "root_arn", "depth"), "resource_arn")
