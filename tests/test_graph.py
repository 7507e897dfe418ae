"""Graph jobs against direct computations on the same inputs."""

import datetime as dt
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import numpy as np
import pytest

from towerline import SUBSCRIBER
from towerline.operators.graph import colocated_pairs, colocation_components, connected_components, pagerank
from towerline.session import checkpoint_root
from towerline.plans import graph
from towerline.plans.graph_sql import COLOCATED_PAIRS_SQL as PAIRS_SQL
from towerline.plans.mobility_sql import OD_FLOWS_SQL




def _duck(sql, base):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pings AS SELECT * FROM read_parquet('{base}/pings.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pairs_and_components(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    expected = Counter((a, b, n, t) for a, b, n, t in _duck(PAIRS_SQL, base))
    pairs = graph.colocated_pairs(spark, base).collect()
    assert Counter(tuple(r) for r in pairs) == expected
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b, _, _ in expected:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    want = {node: (min(g), len(g)) for g in groups.values() for node in g}
    got = {r["subscriber"]: (r["component"], r["size"])
           for r in graph.colocation_components(spark, base).collect()}
    assert got == want


def test_components_small(spark):
    edges = spark.createDataFrame([("b", "c"), ("c", "d"), ("x", "y"), ("a", "d")], "s string, t string")
    got = {r["node"]: r["component"] for r in connected_components(spark, edges, "s", "t").collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x"}


def _power_iteration(edges):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(float)
    for u, _, w in edges:
        out[u] += w
    r = np.full(n, 1.0 / n)
    while True:
        new = np.full(n, 0.15 / n)
        dangling = sum(r[idx[v]] for v in nodes if out[v] == 0)
        new += 0.85 * dangling / n
        for u, v, w in edges:
            new[idx[v]] += 0.85 * r[idx[u]] * w / out[u]
        if np.abs(new - r).sum() < 1e-12:
            return dict(zip(nodes, new))
        r = new


def test_pagerank_small(spark):
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0), ("c", "d", 3.0)]
    df = spark.createDataFrame(edges, "src string, dst string, weight double")
    got = {r["node"]: r["rank"] for r in pagerank(spark, df).collect()}
    want = _power_iteration(edges)
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) < 1e-9
    assert abs(sum(got.values()) - 1) < 1e-12


def test_station_rank(spark, data_root):
    base = f"{data_root}/sf0.01"
    flows = _duck(OD_FLOWS_SQL, base)
    weights = defaultdict(float)
    for _, a, b, moves, _ in flows:
        weights[(a, b)] += moves
    want = _power_iteration([(a, b, w) for (a, b), w in weights.items()])
    got = {r["base_station"]: r["rank"] for r in graph.station_transition_rank(spark, base).collect()}
    assert set(got) == set(want)
    assert max(abs(got[k] - want[k]) for k in want) < 1e-9


def test_components_long_chain(spark):
    # A chain numbered so that the least id sits at one end.
    names = [f"n{i:03d}" for i in range(60)]
    edges = spark.createDataFrame(list(zip(names, names[1:])), "s string, t string")
    got = {r["node"]: r["component"] for r in connected_components(spark, edges, "s", "t").collect()}
    assert got == {n: "n000" for n in names}


@pytest.fixture
def busy_station(spark):
    """Made-up pings: 150 subscribers, all at one station in three hours."""
    rows = [(f"{i:064d}", dt.datetime(2016, 7, 1, hour, i % 60), "B1") for i in range(150) for hour in (8, 9, 10)]
    return spark.createDataFrame(rows, f"{SUBSCRIBER} string, start_time timestamp_ntz, base_station string")


def test_meetings_are_not_shuffled_as_pairs(busy_station):
    pairs = colocated_pairs(busy_station)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(subscriber_a" not in plan
    rows = pairs.collect()
    assert len(rows) == len({(r.subscriber_a, r.subscriber_b) for r in rows}) == 150 * 149 // 2
    assert {(r.shared_slots, r.first_slot_time) for r in rows} == {(3, dt.datetime(2016, 7, 1, 8))}
    assert all(r.subscriber_a < r.subscriber_b for r in rows)


def test_dense_group_takes_little_disk(spark, busy_station):
    checkpoint_root(spark)
    folder = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)

    def size():
        return sum(file.stat().st_size for file in folder.rglob("part-*"))

    before = size()
    rows = colocation_components(spark, busy_station).collect()
    assert {(r.component, r["size"]) for r in rows} == {(f"{0:064d}", 150)} and len(rows) == 150
    # Each of the 11,175 pairs is stored once, without its two ids of 64 characters.
    assert size() - before < 11_175 * 100
