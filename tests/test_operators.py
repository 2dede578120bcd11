"""Operators against brute-force Python versions, on skewed and odd inputs (inputs made up for the tests)."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from zonecast.operators.components import connected_components
from zonecast.operators.dedup import latest_per_key
from zonecast.operators.dense import dense_slots
from zonecast.operators.ordering import successive_pairs, with_global_position, with_running_sum


def skewed(spark, n=3000, seed=1):
    rnd = random.Random(seed)
    # one hot group holding about a third of the rows, plus nulls and ties in the order column
    rows = [("hot" if i % 3 == 0 else (None if i % 11 == 0 else f"g{rnd.randint(0, 40)}"),
             rnd.randint(0, 500), rnd.random()) for i in range(n)]
    return spark.createDataFrame(rows, "g string, t int, x double"), rows


def test_global_position_is_a_gap_free_rank(spark):
    df, rows = skewed(spark)
    got = with_global_position(df, ["g", "t", "x"], "pos").collect()
    assert sorted(r["pos"] for r in got) == list(range(1, len(rows) + 1))
    ordered = sorted(got, key=lambda r: r["pos"])
    keys = [((r["g"] is not None, r["g"] or ""), r["t"], r["x"]) for r in ordered]
    assert keys == sorted(keys)


def test_successive_pairs_match_a_sorted_scan(spark):
    df, rows = skewed(spark)
    got = sorted((r["g"] or "", r["prev"], r["next"]) for r in successive_pairs(df.select("g", "t").distinct(),
                                                                              ["g"], "t").collect())
    groups = {}
    for g, t, _ in rows:
        groups.setdefault(g, set()).add(t)
    expected = []
    for g, ts in groups.items():
        s = sorted(ts)
        expected += [(g or "", a, b) for a, b in zip(s, s[1:])]
    assert got == sorted(expected)


def test_running_sum_matches_prefix_sums(spark):
    df, rows = skewed(spark)
    df = df.withColumn("one", F.lit(1)).select("g", "t", "x", "one")
    got = with_running_sum(df, ["g", "t", "x"], "one", "cs").collect()
    assert sorted(r["cs"] for r in got) == list(range(1, len(rows) + 1))


def test_latest_per_key_breaks_ties_by_the_remaining_columns(spark):
    df = spark.createDataFrame([("a", 1, None), ("a", 2, "x"), ("a", 2, "y"), ("b", None, "z"), ("b", None, "z")],
                               "k string, o int, v string")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], ["o"]).collect())
    assert got == [("a", 2, "y"), ("b", None, "z")]


def test_dense_slots_fill_gaps(spark):
    df = spark.createDataFrame([("z", 0, 1.0, 3), ("z", 23, None, 1)], "k string, h int, v double, n long")
    row = dense_slots(df, ["k"], "h", {"vals": ("v", None), "cnt": ("n", F.lit(0).cast("long"))}).collect()[0]
    assert row["vals"][0] == 1.0 and row["vals"][23] is None and row["vals"][5] is None
    assert row["cnt"][0] == 3 and row["cnt"][23] == 1 and sum(row["cnt"]) == 4


def test_connected_components_match_a_graph_search(spark):
    rnd = random.Random(4)
    names = [f"v{i:03d}" for i in range(120)]
    edges = [(rnd.choice(names), rnd.choice(names)) for _ in range(90)]
    edges += [(f"c{i}", f"c{i + 1}") for i in range(30)]  # a long chain
    verts = names + [f"c{i}" for i in range(31)] + ["lonely"]
    comp = {r["vertex"]: r["component"] for r in connected_components(
        spark.createDataFrame([(v,) for v in verts], "v string"),
        spark.createDataFrame(edges, "src string, dst string")).collect()}
    adj = {v: set() for v in verts}
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    seen, expected = set(), {}
    for v in verts:
        if v in seen:
            continue
        stack, members = [v], set()
        while stack:
            x = stack.pop()
            if x in members:
                continue
            members.add(x)
            stack += list(adj[x] - members)
        seen |= members
        for m in members:
            expected[m] = min(members)
    assert comp == expected
