"""Run expected-result SQL in DuckDB over the same Parquet tables and compare results."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = [
    "payments",
    "new_payments",
    "payment_messages",
    "csv_lines",
    "category_labels",
    "forest_nodes",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), digits) for x in v.toArray())
    return v


def as_bag(cols: list[str], rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(r[i], digits) for i in range(len(cols))) for r in rows)


def assert_same(spark_df, data_dir: str, sql: str, digits: int = 6) -> None:
    """The Spark result equals the DuckDB result as a bag of rows (by column name)."""
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    s_cols = spark_df.columns
    assert sorted(s_cols) == sorted(d_cols), (s_cols, d_cols)
    s_rows = spark_df.collect()
    order = [s_cols.index(c) for c in d_cols]
    s_bag = as_bag(d_cols, [tuple(r[i] for i in order) for r in s_rows], digits)
    d_bag = as_bag(d_cols, d_rows, digits)
    if s_bag != d_bag:
        only_s = list((s_bag - d_bag).items())[:5]
        only_d = list((d_bag - s_bag).items())[:5]
        raise AssertionError(
            f"{len(s_rows)} spark rows vs {len(d_rows)} duckdb rows\n"
            f"only in spark: {only_s}\nonly in duckdb: {only_d}"
        )
