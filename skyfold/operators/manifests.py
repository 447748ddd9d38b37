"""Field extraction from stored YAML build manifests.

The scan, key filter and projection run in Spark; only the YAML parsing runs
in Python workers, one Arrow batch at a time, with PyYAML's safe loader
(YAML 1.1 scalars, so a tag written ``1.10`` reads as the number 1.1).
"""

from __future__ import annotations

import datetime as dt
import json
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Suite type that marks a run of the full test suite.
FULL_SUITE = "suites.interuss.dss.all_tests"

EXTRACTED = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("status", T.IntegerType()),
    T.StructField("repository", T.StringType()), T.StructField("tag", T.StringType()),
    T.StructField("dss_test_only", T.BooleanType()), T.StructField("error", T.StringType()),
])


def _loader():
    import yaml
    return getattr(yaml, "CSafeLoader", yaml.SafeLoader)


def render_scalar(value) -> str | None:
    """Text of an extracted YAML value: strings as they are, numbers in their
    shortest decimal form, booleans as ``true``/``false``, dates in ISO form,
    collections as JSON."""
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        return repr(value)
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()
    if isinstance(value, str):
        return value
    return json.dumps(value, default=str, sort_keys=True)


def _nested(doc, *path):
    node = doc
    for part in path:
        if not isinstance(node, dict):
            return None
        node = node.get(part)
    return node


def extract_manifest(content: bytes | None, strict: bool = False) -> tuple[int, str | None, str | None, bool, str | None]:
    """``(status, repository, tag, dss_test_only, error)`` of one manifest.

    Lenient by default: an empty document or one whose top level is not a
    mapping gives nulls and false with status 200. ``strict`` rejects those
    with 500 as well, as the earlier manifest handlers did.
    """
    import yaml
    try:
        text = bytes(content or b"").decode("utf-8")
    except UnicodeDecodeError as exc:
        return 500, None, None, False, f"not valid UTF-8: {exc.reason} at byte {exc.start}"
    try:
        doc = yaml.load(text, Loader=_loader())
    except yaml.YAMLError as exc:
        problem = getattr(exc, "problem", None) or str(exc).splitlines()[0]
        return 500, None, None, False, f"not valid YAML: {problem}"
    except (ValueError, TypeError, OverflowError, RecursionError) as exc:  # such as the date 2024-02-30
        return 500, None, None, False, f"not a valid value: {exc}"
    if not isinstance(doc, dict):
        if strict:
            return 500, None, None, False, "document is not a mapping"
        return 200, None, None, False, None
    meta = doc.get("metadata")
    repository = render_scalar(meta.get("repository")) if isinstance(meta, dict) else None
    tag = render_scalar(meta.get("tag")) if isinstance(meta, dict) else None
    suite = _nested(doc, "v1", "action", "test_suite", "suite_type")
    return 200, repository, tag, isinstance(suite, str) and suite == FULL_SUITE, None


def _extract_batches(batches: Iterator[pd.DataFrame], strict: bool = False) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [extract_manifest(c, strict) for c in batch["content"]]
        out = pd.DataFrame(rows, columns=["status", "repository", "tag", "dss_test_only", "error"])
        out.insert(0, "key", batch["key"].values)
        out["status"] = out["status"].astype("int32")
        out["dss_test_only"] = out["dss_test_only"].astype(bool)
        yield out


def manifest_objects(objects: DataFrame, prefix: str = "manifests/", suffix: str = ".yaml") -> DataFrame:
    return objects.where(F.col("key").startswith(prefix) & F.col("key").endswith(suffix))


def extract_manifests(objects: DataFrame, strict: bool = False) -> DataFrame:
    """One row per manifest object with status 200 or 500 and the fields."""
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _extract_batches(batches, strict)
    return objects.select("key", "content").mapInPandas(extract, EXTRACTED)
