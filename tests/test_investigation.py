"""Rings, account behaviour and explanations against plain versions, on rows made up here."""

import datetime
import math
import os
import random
from collections import Counter, defaultdict

import pytest

from txrisk.operators import behaviour
from txrisk.operators.behaviour import account_behaviour
from txrisk.operators.components import connected_components
from txrisk.operators.forest import mllib_forest
from txrisk.operators.rings import fraud_rings
from txrisk.plans import investigation, scoring

NAN = float("nan")


def plain_components(pairs):
    """Smallest reachable node of every node, by merging sets."""
    group = {}
    for a, b in pairs:
        merged = group.get(a, {a}) | group.get(b, {b})
        for node in merged:
            group[node] = merged
    return {node: min(members) for node, members in group.items() if len(members) > 1}


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(4)
    chain = [(i, i + 1) for i in range(1000, 1200)]
    star = [(5000, 5000 + i) for i in range(1, 300)]
    loose = [(rng.randrange(400), rng.randrange(400)) for _ in range(180)]
    links = chain + star + loose + loose[:20] + [(7, 7)]
    rng.shuffle(links)
    df = spark.createDataFrame(links + [(None, 3), (4, None)], "a long, b long")
    got = connected_components(df, "a", "b").collect()
    assert len(got) == len({r["node"] for r in got})
    assert {r["node"]: r["component"] for r in got} == plain_components(links)
    assert connected_components(df.where("false"), "a", "b").isEmpty()


def test_rings_match_a_plain_version(spark):
    rng = random.Random(8)
    devices = [None, "", "  ", "shared", " shared", *(f"d{i}" for i in range(120)), *(f" d{i} " for i in range(40)), "D1"]
    rows = [(rng.choice([None, *range(150)]), rng.choice(devices), rng.choice([0, 1, 1, None])) for _ in range(350)]
    used = {(a, d.strip(" ")) for a, d, y in rows if y == 1 and a is not None and d and d.strip(" ") not in ("", "shared")}
    by_device = defaultdict(set)
    for a, d in used:
        by_device[d].add(a)
    ring = plain_components([(min(own), a) for own in by_device.values() for a in own])
    expected = {a: (r, sum(s == r for s in ring.values()), len({d for b, d in used if ring.get(b) == r})) for a, r in ring.items()}
    payments = spark.createDataFrame(rows + rows[:50], "account_id long, device_id string, fraud_label int")
    got = fraud_rings(payments, spark.createDataFrame([("shared",), (None,)], "device_id string")).collect()
    assert len(got) == len(expected) > 10
    assert {r[0]: tuple(r)[1:] for r in got} == expected


def test_behaviour_matches_a_plain_version(spark):
    rng = random.Random(2)
    start = datetime.datetime(2026, 1, 1)
    day = datetime.timedelta(hours=24)

    def made_up(n):
        rows = [(rng.choice([None, *range(n)]), rng.choice([None, 1, 1, 1, 2, 3]),
                 rng.choice([None, *(start + datetime.timedelta(hours=6 * h, microseconds=h % 3) for h in range(40))]),
                 rng.choice([None, "a", "A", "a ", "b"]), rng.choice([None, NAN, math.inf, 0.1, -5.25, 1e9, 3e20])) for _ in range(n)]
        return rows + rows[: n // 5]  # exact repeats

    tables = {"history": made_up(160), "new": made_up(80)}
    line = [(s, *r) for s, rows in tables.items() for r in {str(r): r for r in rows}.values() if r[1] is not None and r[2]]

    def describe(source, i, account, at, device, _):
        earlier = [r for r in line if r[2] == account and r[3] < at]
        recent = [r for r in earlier if at - r[3] <= day]
        amount = math.fsum(r[5] for r in recent if r[5] is not None and math.isfinite(r[5]))
        since = min(((at - r[3]).total_seconds() for r in earlier), default=None)
        new = None if device is None else all(r[4] != device for r in earlier)
        return source, i, account, at, len(recent), f"{amount:.9g}", since, new

    schema = "transaction_id long, account_id long, transaction_time timestamp_ntz, device_id string, amount double"
    frames = {s: spark.createDataFrame(rows, schema) for s, rows in tables.items()}
    got = account_behaviour(**frames).collect()
    assert Counter((*r[:5], f"{r[5]:.9g}", *r[6:]) for r in map(tuple, got)) == Counter(describe(*r) for r in line)
    assert account_behaviour(**{s: df.where("false") for s, df in frames.items()}).isEmpty()


def test_repeated_rows_are_found_in_one_read(spark, tmp_path):
    rows = [(1, None, 5.0, "a"), (1, 5.0, None, "a"), (1, NAN, 0.0, None), (1, NAN, -0.0, None), (1, 5.0, None, "a "), (None, None, None, None)]
    spark.createDataFrame(rows * 3, "i long, x double, y double, s string").repartition(5).write.parquet(str(tmp_path / "rows"))
    got = behaviour.without_repeats(spark.read.parquet(str(tmp_path / "rows")))
    assert Counter(str(tuple(r)) for r in got.collect()) == Counter(
        ["(1, None, 5.0, 'a')", "(1, 5.0, None, 'a')", "(1, nan, 0.0, None)", "(1, 5.0, None, 'a ')", "(None, None, None, None)"]
    )
    plan = got._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == 1
    assert "ExistingRDD" not in plan  # nothing was read beforehand to find the repeats


def test_behaviour_sorts_the_timeline_once(spark, monkeypatch):
    sorts, totals = [], behaviour.running_totals
    monkeypatch.setattr(behaviour, "running_totals", lambda *a: sorts.append(a) or totals(*a))
    at = datetime.datetime(2026, 1, 5, 12)
    rows = [(i, "a", at + datetime.timedelta(hours=i), "d", 1.0) for i in range(3)]
    df = spark.createDataFrame(
        rows, "transaction_id long, account_id string, transaction_time timestamp_ntz, device_id string, amount double"
    )
    got = account_behaviour(history=df).orderBy("transaction_id").collect()
    assert [r["seconds_since_previous"] for r in got] == [None, 3600, 3600]
    assert len(sorts) == 1


def test_devices_are_compared_before_the_sums_join(spark):
    row = (1, "a", datetime.datetime(2026, 1, 5), "d", 1.0)
    df = spark.createDataFrame(
        [row], "transaction_id long, account_id string, transaction_time timestamp_ntz, device_id string, amount double"
    )
    got = account_behaviour(history=df)
    assert got.collect() == [("history", 1, "a", row[2], 0, 0.0, None, True)]
    joins = [line for line in got._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]
    assert "device_id" not in joins[0] and "device_id" in joins[1]


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_explanations_follow_the_paths(spark, small_dir):
    nodes = spark.read.parquet(f"{small_dir}/forest_nodes.parquet")
    trees = defaultdict(dict)
    for r in nodes.collect():
        trees[r["tree_id"]][r["node_id"]] = r
    new = spark.read.parquet(f"{small_dir}/new_payments.parquet")
    got = {r["transaction_id"]: r for r in investigation.explain(scoring.stored_scorer(spark, small_dir), nodes, new, 0.6).collect()}
    slots = {r["transaction_id"]: r for r in scoring.batch_score(spark, small_dir).where("fraud_probability > 0.6").collect()}
    assert got.keys() == slots.keys() and len(got) > 20

    def share(node):
        return node["impurity_stats"][1] / sum(node["impurity_stats"])

    for i, row in slots.items():
        base, parts = 0.0, [0.0] * 10
        for tree in trees.values():
            at = tree[0]
            base += share(at) / len(trees)
            while at["left_child"] != -1:
                x, split = row[f"f{at['feature_index']}"], at["split_values"]
                left = x <= split[0] if at["num_categories"] == -1 else x in split
                child = tree[at["left_child"] if left else at["right_child"]]
                parts[at["feature_index"]] += (share(child) - share(at)) / len(trees)
                at = child
        assert [got[i]["base"], *(got[i][f"c{k}"] for k in range(10))] == pytest.approx([base, *parts], abs=1e-12)
        assert base + sum(parts) == pytest.approx(row["fraud_probability"], abs=1e-12)


def test_a_forest_of_many_nodes_is_scored(spark, tmp_path):
    """One tree that splits the amount at every whole number: 32,767 nodes."""
    from pyspark.ml.linalg import Vectors

    nodes = []

    def grow(low, high):
        own = len(nodes)
        nodes.append(None)
        if high - low == 1:
            nodes[own] = (0, own, 0.0, 0.0, [16384.0 - low, float(low)], 1, -1.0, -1, -1, -1, [], -1)
        else:
            middle = (low + high) // 2
            left, right = grow(low, middle), grow(middle, high)
            nodes[own] = (0, own, 0.0, 0.5, [1.0, 1.0], 1, 0.1, left, right, 1, [middle - 0.5], -1)
        return own

    grow(0, 16384)
    schema = ("tree_id int, node_id int, prediction double, impurity double, impurity_stats array<double>, raw_count long, "
              "gain double, left_child int, right_child int, feature_index int, split_values array<double>, num_categories int")
    model = mllib_forest(spark.createDataFrame(nodes, schema), str(tmp_path / "forest"))
    for amount in (0, 1, 777, 16383):
        assert model.predictProbability(Vectors.dense([0.0, float(amount), *[0.0] * 8]))[1] == pytest.approx(amount / 16384)
