"""Ingest of saved cost-service answer pages.

Each saved page holds ``ResultsByTime[]`` of ``TimePeriod{Start,End}`` and
``Groups[]{Keys[], Metrics{name: {Amount, Unit}}}``. Each body is parsed once
into a variant and read by fixed paths and types, flattened to one row per
period and group, and pages of one request are simply concatenated (a group
repeated across pages is kept). Unreadable pages give one row with a reason
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.functions.json_text import json_value
from skyfold.functions.money import SUM_TYPE

FLAT_COLUMNS = ["request_id", "page", "result_index", "group_index", "account_id", "period_start", "period_end",
                "service", "amortized_cost", "unblended_cost", "usage_quantity", "unit"]


def page_problem(body, parsed) -> F.Column:
    """Why a page cannot be read, or null for a good page."""
    results = F.try_variant_get(parsed, "$.ResultsByTime", "array<variant>")
    return (F.when(body.isNull() | (F.trim(body) == ""), F.lit("empty body"))
             .when(parsed.isNull(), F.lit("not valid JSON"))
             .when(results.isNull(), F.lit("not an object with a ResultsByTime list")))


def _get(v, path: str, ddl: str = "string") -> F.Column:
    return F.try_variant_get(v, path, ddl)


def flatten_cost_responses(pages: DataFrame) -> DataFrame:
    """One row per page, result and group, with exact decimal amounts (null
    when a metric is absent); repeated pages count once.

    ``service`` is the first key; ``account_id`` is the second key for
    service-and-account answers, else the page's account (null for the whole
    organization). Fields are read from the parsed variant, so a malformed entry
    only nulls its own fields. A page that can't be read gives one row with the
    ``reason``; a page or result without entries one with null positions. All of
    it comes from a single pass; write it once before splitting it.
    """
    parsed = json_value(F.col("body"))
    checked = (pages.dropDuplicates(["request_id", "page"]).withColumn("_parsed", parsed)
               .withColumn("reason", page_problem(F.col("body"), F.col("_parsed"))).drop("body"))
    entries = F.when(F.col("reason").isNull(), _get(F.col("_parsed"), "$.ResultsByTime", "array<variant>"))
    results = checked.select("request_id", "page", "request_kind", "account_id", "fetched_at", "reason",
                             F.posexplode_outer(entries).alias("result_index", "result"))
    groups = results.select(
        "*", F.posexplode_outer(_get(F.col("result"), "$.Groups", "array<variant>")).alias("group_index", "group"))
    r, g = F.col("result"), F.col("group")
    keys = _get(g, "$.Keys", "array<string>")

    def amount(metric: str) -> F.Column:
        return _get(g, f"$.Metrics.{metric}.Amount").try_cast(SUM_TYPE)

    return groups.select(
        "request_id", "page",
        F.col("result_index").cast("int").alias("result_index"),
        F.col("group_index").cast("int").alias("group_index"),
        F.when(F.col("request_kind") == "service_account", F.get(keys, 1))
         .otherwise(F.col("account_id")).alias("account_id"),
        F.try_to_date(_get(r, "$.TimePeriod.Start"), "yyyy-MM-dd").alias("period_start"),
        F.try_to_date(_get(r, "$.TimePeriod.End"), "yyyy-MM-dd").alias("period_end"),
        F.get(keys, 0).alias("service"),
        amount("AmortizedCost").alias("amortized_cost"),
        amount("UnblendedCost").alias("unblended_cost"),
        amount("UsageQuantity").alias("usage_quantity"),
        _get(g, "$.Metrics.UnblendedCost.Unit").alias("unit"),
        "request_kind", "fetched_at", "reason",
    )


def problems(flat: DataFrame) -> DataFrame:
    """Unreadable pages of flattened answers, with the reason."""
    return flat.where("reason is not null").select("request_id", "page", "reason")


def flatten_service_account_responses(flat: DataFrame) -> DataFrame:
    """Answers grouped by service and account as the cross-account report's base
    table: the unblended amount is the cost, the period start also reads
    ``YYYY-MM``."""
    rows = flat.where("request_kind = 'service_account' and group_index is not null")
    return rows.select("request_id", "service", "account_id", "period_start", F.date_format("period_start", "yyyy-MM").alias("period"),
                       F.col("unblended_cost").alias("cost"), "unit")
