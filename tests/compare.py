"""Order-insensitive comparison of a Spark result with a DuckDB statement
over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value):
    if isinstance(value, Decimal):
        return ("d", value.quantize(Decimal("1e-10")))
    if isinstance(value, float):
        if math.isnan(value):
            return ("f", "nan")
        return ("f", float(f"{value:.9g}"))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", value)
    if isinstance(value, (bytes, bytearray)):
        return ("b", bytes(value))
    if isinstance(value, dict):
        return ("m", tuple(sorted(value.items())))
    return ("v", value)


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def assert_same(spark_df, tables_dir: str, sql: str) -> None:
    columns, expected = duckdb_rows(tables_dir, sql)
    assert spark_df.columns == columns, f"columns differ: {spark_df.columns} vs {columns}"
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(expected)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: {g} vs {w}"
