"""Graph operators against brute-force versions on small made-up graphs."""

import random

import numpy as np
import pytest

from quarry.operators import suggest
from quarry.operators.graph import bipartite_start, connected_components, pagerank
from quarry.plans import bars


def brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_of_a_long_chain_and_islands(spark):
    rng = random.Random(7)
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)]
    islands = [(f"x{rng.randrange(40):02d}", f"x{rng.randrange(40):02d}") for _ in range(30)]
    edges = chain + islands + [("y", "y")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == brute_components(edges)


def test_bar_communities_smallest_bar(spark):
    freq = spark.createDataFrame(
        [("ann", "Oak"), ("bo", "Oak"), ("bo", "Elm"), ("cy", "Yew"), ("Yew", "Ash")], "drinker string, bar string"
    )
    got = {(r.kind, r.name): r.component for r in bars.bar_communities(freq).collect()}
    assert got[("drinker", "ann")] == "Elm"
    assert got[("bar", "Oak")] == "Elm"
    assert got[("drinker", "cy")] == "Yew"
    assert got[("drinker", "Yew")] == "Ash"
    assert got[("bar", "Yew")] == "Yew"


def exact_pagerank(edges, d=0.85):
    nodes = sorted({n for e in edges for n in e})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = {}
    for a, b in set(edges):
        out.setdefault(a, set()).add(b)
    for a, targets in out.items():
        for b in targets:
            m[idx[b], idx[a]] = 1.0 / len(targets)
    dangling = np.array([0.0 if node in out else 1.0 for node in nodes])
    m += np.outer(np.ones(n) / n, dangling)
    x = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    return dict(zip(nodes, x))


def test_pagerank_with_dangling_nodes(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "d"), ("e", "a")]
    got = {r.node: r.score for r in pagerank(spark.createDataFrame(edges, "src string, dst string")).collect()}
    exact = exact_pagerank(edges)
    assert got == pytest.approx(exact, abs=1e-9)
    assert sum(got.values()) == pytest.approx(1.0)


def test_beer_popularity_matches_exact(spark):
    rng = random.Random(3)
    pairs = {(f"d{rng.randrange(30)}", f"b{rng.randrange(12)}") for _ in range(70)} | {("d99", "b99")}
    likes = spark.createDataFrame(sorted(pairs), "drinker string, beer string")
    got = {r.beer: r.score for r in bars.beer_popularity_rank(likes).collect()}
    sym = [("d" + a, "b" + b) for a, b in pairs] + [("b" + b, "d" + a) for a, b in pairs]
    exact = {k[1:]: v for k, v in exact_pagerank(sym).items() if k.startswith("b")}
    assert got == pytest.approx(exact, rel=1e-8)


def test_bipartite_start_has_fixed_point_side_masses(spark):
    pairs = [("d1", "b1"), ("d2", "b1"), ("d3", "b2")]
    sym = pairs + [(b, a) for a, b in pairs]
    edges = spark.createDataFrame(
        [(a, b, a.startswith("d"), "c1" if a in ("d1", "d2", "b1") else "c2") for a, b in sym],
        "src string, dst string, side boolean, comp string",
    )
    start = {r.node: r.score for r in bipartite_start(edges, "side", "comp").collect()}
    exact = exact_pagerank(sym)
    assert sum(start.values()) == pytest.approx(1.0)
    assert start["d1"] + start["d2"] == pytest.approx(exact["d1"] + exact["d2"])


def test_suggestions_are_the_same_in_many_groups_and_blocks(spark, monkeypatch):
    likes = [(f"d{n % 23}", f"b{n * n % 17:02d}") for n in range(150)]
    df = spark.createDataFrame(likes, "drinker string, beer string")
    whole = sorted(map(tuple, bars.recommend_beers(df, 3).collect()))
    monkeypatch.setattr(suggest, "HELD_PER_GROUP", 20)
    monkeypatch.setattr(suggest, "LIKENESSES_PER_BLOCK", 30)
    assert whole and sorted(map(tuple, bars.recommend_beers(df, 3).collect())) == whole


def test_suggestions_never_put_every_score_in_a_shuffle(spark):
    likes = spark.createDataFrame([("ann", "Oak"), ("ann", "Elm"), ("bo", "Oak"), ("bo", "Yew")], "drinker string, beer string")
    got = bars.recommend_beers(likes)
    assert {(r.drinker, r.pos, r.beer, r.score) for r in got.collect()} == {
        ("ann", 1, "Yew", 0.707106781), ("bo", 1, "Elm", 0.707106781)
    }
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "sum(alike" not in plan and "FlatMapCoGroupsInPandas" in plan


def test_beer_ranks_iterate_over_numbers_instead_of_names(spark, monkeypatch):
    seen = []

    def spy(edges, **options):
        seen.extend(kind for _, kind in edges.dtypes)
        return pagerank(edges, **options)

    monkeypatch.setattr(bars, "pagerank", spy)
    likes = spark.createDataFrame([("Oak", "Oak"), ("bo", "Oak")], "drinker string, beer string")
    assert [r.beer for r in bars.beer_popularity_rank(likes).collect()] == ["Oak"]
    assert seen == ["bigint", "bigint"]
