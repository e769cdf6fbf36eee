"""Report queries against expected SQL, and approximate ones against exact values."""

import math

import pytest

from oracle import assert_same, duckdb_rows
from txrisk.plans import reports as q

CASES = [
    ("fraud_rate_by_type", q.FRAUD_RATE_BY_TYPE_SQL),
    ("fraud_rate_by_hour", q.FRAUD_RATE_BY_HOUR_SQL),
    ("duplicate_transaction_ids", q.DUPLICATE_TRANSACTION_IDS_SQL),
    ("account_history_count", q.ACCOUNT_HISTORY_COUNT_SQL),
    ("parquet_scan", q.PARQUET_SCAN_SQL),
    ("parquet_overwrite", q.PARQUET_OVERWRITE_SQL),
    ("table_profile", q.TABLE_PROFILE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, data_dir, name, sql):
    assert_same(getattr(q, name)(spark, data_dir), data_dir, sql)


def test_preview_takes_first_keys(spark, data_dir):
    got = q.preview(spark, data_dir).collect()
    _, want = duckdb_rows(data_dir, q.PREVIEW_SQL)
    assert len(got) == len(want) == 5
    assert [(r[0], r[2]) for r in got] == [(r[0], r[2]) for r in want]


def test_device_estimate_within_five_percent(spark, data_dir):
    row = q.device_cardinality_estimate(spark, data_dir).collect()[0]
    _, exact = duckdb_rows(data_dir, "SELECT count(DISTINCT device_id) FROM payments")
    n = exact[0][0]
    assert abs(row["distinct_devices"] - n) <= 0.05 * n
    assert row["over_cap"] == (row["distinct_devices"] > 255)


def test_amount_quantiles_rank_error(spark, data_dir):
    rows = q.amount_quantiles(spark, data_dir).collect()
    _, vals = duckdb_rows(
        data_dir, "SELECT amount FROM payments WHERE amount IS NOT NULL AND NOT isnan(amount) ORDER BY amount"
    )
    amounts = [v[0] for v in vals]
    n = len(amounts)
    share = sum(1 for a in amounts if a > 10000) / n
    assert [r["p"] for r in rows] == [0.5, 0.9, 0.99, 0.999]
    prev = -math.inf
    for r in rows:
        assert r["amount"] >= prev
        prev = r["amount"]
        lo = sum(1 for a in amounts if a < r["amount"])
        hi = sum(1 for a in amounts if a <= r["amount"])
        target = r["p"] * n
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1
        assert r["share_above_limit"] == pytest.approx(share, abs=1e-12)
