"""Deploy requests: resource-name parsing, required fields, service catalog
expansion, image tags and build parameters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.functions.json_text import json_members

RESOURCE_FIELDS = ("product", "project", "domain", "environment", "ec2number")


def parse_resource_names(df: DataFrame, column: str = "resource_name",
                         fields: Sequence[str] = RESOURCE_FIELDS) -> DataFrame:
    """Split a ``-`` separated name into ``fields``; the last field takes the
    remainder with its hyphens. ``name_valid`` is true when every field is
    present and non-empty."""
    parts = F.split(F.col(column), "-", len(fields))
    out = df
    for i, name in enumerate(fields):
        out = out.withColumn(name, F.get(parts, i))
    valid = F.size(parts) == len(fields)
    for name in fields:
        valid = valid & (F.coalesce(F.length(F.col(name)), F.lit(0)) > 0)
    return out.withColumn("name_valid", F.coalesce(valid, F.lit(False)))


def missing_fields(required: Sequence[str]) -> Column:
    """Names of the required fields that are null or empty, in declared order,
    joined by ``, `` (spaces count as present)."""
    flags = [F.when(F.col(f).isNull() | (F.col(f) == ""), F.lit(f)) for f in required]
    return F.array_join(F.array_compact(F.array(*flags)), ", ")


def validate_required_fields(df: DataFrame, required: Sequence[str], key: str = "request_id") -> DataFrame:
    """``missing`` (empty string when none) and ``status`` 400 or 200."""
    missing = missing_fields(required)
    return df.select(key, missing.alias("missing"),
                     F.when(missing == "", F.lit(200)).otherwise(F.lit(400)).alias("status"))


HEX40 = r"^[0-9a-f]{40}\z"


def derive_image_tag(docker_tag: Column, git_ref: Column, always_cut: bool = False) -> Column:
    """An explicit tag wins; a 40-digit lower-case hex commit is cut to 8
    characters; another non-empty ref passes through; else ``latest``. With
    ``always_cut`` every non-empty ref is cut to 8."""
    explicit = F.nullif(docker_tag, F.lit(""))
    ref = F.nullif(git_ref, F.lit(""))
    cut = F.substring(ref, 1, 8)
    from_ref = cut if always_cut else F.when(ref.rlike(HEX40), cut).otherwise(ref)
    return F.coalesce(explicit, from_ref, F.lit("latest"))


def stack_name(service: Column, environment: Column) -> Column:
    return F.concat(service, F.lit("-"), environment, F.lit("-stack"))


def template_name(service: Column) -> Column:
    return F.when(service.endswith("-core"), F.concat(service, F.lit("-template.yaml"))) \
            .otherwise(F.concat(service, F.lit(".yaml")))


def expand_service_requests(requests: DataFrame, catalog: Sequence[str], all_word: str = "all") -> DataFrame:
    """A request for exactly ``all_word`` becomes one row per catalog service
    with its 1-based position; any other service one row with null position.

    The catalog is a short constant list, expanded per row with ``posexplode``,
    so no join is needed and a burst of ``all`` requests costs no shuffle.
    """
    names = F.array(*[F.lit(s) for s in catalog])
    expanded = F.when(F.col("service") == all_word,
                      F.transform(names, lambda s, i: F.struct(s.alias("service"), (i + 1).alias("position"))))\
                .otherwise(F.array(F.struct(F.col("service").alias("service"),
                                            F.lit(None).cast("int").alias("position"))))
    return (requests.withColumn("_svc", F.explode(expanded))
                    .withColumn("service", F.col("_svc.service"))
                    .withColumn("position", F.col("_svc.position").cast("int"))
                    .drop("_svc"))


def explode_json_parameters(df: DataFrame, column: str = "parameters", key: str = "request_id",
                            name: str | None = None) -> DataFrame:
    """One row per member of a JSON object: name and value as text (strings
    unquoted, other values as JSON text, JSON null as null). Null, invalid or
    non-object text gives no rows; a repeated name keeps its last value. With
    ``name`` only that member is returned (when present)."""
    members = json_members(F.col(column))
    if name is not None:
        members = F.map_filter(members, lambda k, v: k == F.lit(name))
    return df.select(key, F.explode(members).alias("param_key", "param_value"))


def union_service_lists(lists: DataFrame) -> DataFrame:
    """Concatenate named service lists ``(origin, list_position, services)``
    into one catalog, keeping each entry's origin, its order
    ``(list_position, item_position)`` and duplicates."""
    return lists.select("origin", "list_position",
                        F.posexplode("services").alias("item_position", "service")) \
                .withColumn("item_position", F.col("item_position").cast("int"))


def distinct_service_map(catalog: DataFrame) -> DataFrame:
    """One row per service with the origin of the last list naming it."""
    order = F.struct(F.col("list_position"), F.col("item_position"))
    return catalog.groupBy("service").agg(F.max_by("origin", order).alias("origin"))
