"""Running totals, drift, history counts, ageing, promotion and the export-to-predictions job."""

import datetime
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from txrisk.operators import metrics
from txrisk.operators.drift import feature_drift
from txrisk.operators.history import account_history_count, with_history_count
from txrisk.operators.registry import ModelRegistry
from txrisk.operators.running import running_totals
from txrisk.plans import scoring
from txrisk.schema import SLOT_COLS


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def plain_auc(rows):
    """Share of (fraud, other) pairs that are in the right order; ties count half."""
    pos, neg = ([s for s, y in rows if y == k] for k in (1, 0))
    pairs = [(p > n) + (p == n) / 2 for p in pos for n in neg]
    return sum(pairs) / len(pairs) if pairs else None


def test_running_totals_of_a_large_and_many_small_groups(spark):
    rng = random.Random(1)
    rows = [("hot" if i % 3 else f"g{i % 40}", i, rng.randint(0, 9)) for i in rng.sample(range(3000), 3000)]
    got = running_totals(spark.createDataFrame(rows, "g string, at int, v int"), ["g"], ["at"], ["v"]).collect()
    groups = defaultdict(list)
    for g, at, v in sorted(rows, key=lambda r: r[1]):
        groups[g].append((at, v))
    expected = {(g, at): (sum(v for _, v in own[:i]), sum(v for _, v in own)) for g, own in groups.items() if g != "hot"
                for i, (at, _) in enumerate(own)}
    before = 0
    for at, v in groups["hot"]:
        expected["hot", at] = before, sum(v for _, v in groups["hot"])
        before += v
    assert {(r.g, r.at): (r.v_before, r.v_total) for r in got} == expected


def slots(spark, seed, n, shift=0.0):
    rng = random.Random(seed)
    rows = [[float(rng.randrange(4)), rng.choice([0.0, -1.5, rng.random()]) + shift] + [float(rng.randrange(3))] * 8 for _ in range(n)]
    return rows, spark.createDataFrame(rows, ", ".join(f"{s} double" for s in SLOT_COLS))


def test_drift_matches_the_definition(spark):
    (a, one), (b, other) = slots(spark, 1, 230), slots(spark, 2, 170, 0.2)
    got = {r["slot"]: r for r in feature_drift(one, other).collect()}
    for slot in range(10):
        x, y = [r[slot] for r in a], [r[slot] for r in b]
        if slot in (0, 5):
            p, q = Counter(x), Counter(y)
            expected = sum(abs(p[k] / 230 - q[k] / 170) for k in p | q) / 2
        else:
            expected = max(abs(sum(v <= k for v in x) / 230 - sum(v <= k for v in y) / 170) for k in {*x, *y})
        assert got[slot]["distance"] == pytest.approx(expected, abs=1e-12)
        assert (got[slot]["history_rows"], got[slot]["new_rows"]) == (230, 170)
    swapped = {r["slot"]: r["distance"] for r in feature_drift(other, one).collect()}
    assert all(swapped[k] == pytest.approx(r["distance"], abs=1e-12) for k, r in got.items())
    assert {r["distance"] for r in feature_drift(one, one).collect()} == {0.0}
    assert {r["distance"] for r in feature_drift(one, other.where("false")).collect()} == {None}


def test_history_counts_over_two_tables(spark):
    rng = random.Random(3)

    def made_up(n):
        day = datetime.datetime(2026, 1, 1)
        rows = [(rng.choice([None, *range(40)]), rng.choice([1, 1, 1, 2, None]),
                 rng.choice([None, *(day + datetime.timedelta(hours=h) for h in range(6))]), rng.choice([1.0, float("nan"), None]))
                for _ in range(n)]
        return rows + rows[: n // 4]  # exact repeats

    schema = "transaction_id long, account_id long, transaction_time timestamp_ntz, amount double"
    old, new = made_up(300), made_up(200)
    distinct = [k for t in (old, new) for k in {(i, a, at, str(x)) for i, a, at, x in t} if None not in k[:3]]

    def count(i, a, at):
        return None if None in (i, a, at) else sum(b == a and (t, j) < (at, i) for j, b, t, _ in distinct)

    old_rows, new_rows = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)
    got = with_history_count(new_rows, old_rows).collect()
    assert Counter((r[0], r[1], r[2], str(r[3]), r[4]) for r in got) == Counter((i, a, t, str(x), count(i, a, t)) for i, a, t, x in new)
    distinct = [k for k in {(i, a, at, str(x)) for i, a, at, x in old} if None not in k[:3]]
    alone = account_history_count(old_rows).collect()
    assert Counter(map(tuple, alone)) == Counter((i, a, t, count(i, a, t)) for i, a, t, _ in distinct)


def test_auc_per_group_matches_pairs(spark):
    rng = random.Random(5)
    rows = [(g, rng.choice([0.1, 0.5, rng.random()]), int(rng.random() < 0.3)) for g in "abc" for _ in range(80)] + [("d", 0.5, 1)]
    df = spark.createDataFrame(rows, "g string, score double, y int")
    counts = df.groupBy("g", "score").agg(F.sum("y").alias("pos"), F.sum(1 - F.col("y")).alias("neg"))
    got = {r["g"]: (r["auc"], r["rows"]) for r in metrics.auc_from_counts(counts, ["g"]).collect()}
    for g in "abc":
        assert got[g] == (pytest.approx(plain_auc([(s, y) for k, s, y in rows if k == g])), 80)
    assert got["d"] == (None, 1)


def test_only_a_strictly_better_model_goes_live(spark, small_dir, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    assert registry.live() is None
    scorer = scoring.stored_scorer(spark, small_dir)
    scorer.save(f"{tmp_path}/a")
    registry.promote(f"{tmp_path}/a")
    files = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*")}
    for new, old in ((0.7, 0.7), (0.6, 0.7), (None, 0.7), (0.7, None)):
        assert not registry.promote_if_better(f"{tmp_path}/b", new, old)
    assert files == {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*")}
    assert registry.load().forest.toDebugString == scorer.forest.toDebugString
    assert registry.promote_if_better(f"{tmp_path}/a", 0.8, 0.7) and registry.live().version == 2


def _payment_columns():
    from txrisk.schema import RAW_TRANSACTION

    return [(f.name, f.dataType) for f in RAW_TRANSACTION.fields]
