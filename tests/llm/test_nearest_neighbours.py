"""Neighbour search against all inner products, on made-up vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from solarchive.llm import nearest_neighbours
from solarchive.llm.components import connected_components


def test_neighbours_match_brute_force_with_copies_and_unusable_rows(spark, monkeypatch):
    monkeypatch.setattr(nearest_neighbours, "GROUP", 150)  # several blocks, so that the graph is walked
    draw = np.random.default_rng(2)
    made = draw.normal(size=(400, 8)).astype(np.float32)
    made[300:330] = made[0]
    odd = [(900, None), (901, [0.0] * 8), (902, [None] + [1.0] * 7), (903, [float("nan")] * 8), (904, [float("inf")] * 8)]
    rows = [(i, x.tolist()) for i, x in enumerate(made)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for r in nearest_neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, steps=4, opening=60).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 400, 20))
    hits = 0
    for q, near in found.items():
        scores = made.astype(float) @ made[q].astype(float)
        order = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:20]
        hits += len(set(order) & {i for i, _ in near})
        assert len(near) == 20 and np.allclose([s for _, s in near], scores[[i for i, _ in near]], rtol=1e-12)
    assert hits >= 0.95 * 20 * len(found)
    few = nearest_neighbours.nearest_neighbours(table.where("vec_id < 3 or vec_id > 900"), F.col("vec_id") == 0).collect()
    assert {r.vec_id for r in few} == {1, 2}
    assert nearest_neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_the_search_goes_on_until_it_finds_hardly_any_nearer_vectors(spark, monkeypatch):
    monkeypatch.setattr(nearest_neighbours, "GROUP", 100)
    made = np.random.default_rng(4).normal(size=(1200, 8)).astype(np.float32)
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(made)], "vec_id long, embedding array<float>")
    scores = made[::40].astype(float) @ made.T.astype(float)
    scores[np.arange(30), np.arange(0, 1200, 40)] = -np.inf
    nearest = {(40 * q, int(i)) for q, row in enumerate(scores) for i in np.argsort(-row)[:20]}

    def recall() -> float:
        found = nearest_neighbours.nearest_neighbours(table, F.col("vec_id") % 40 == 0, descents=1, steps=1, opening=4).collect()
        return len(nearest & {(r.query_id, r.vec_id) for r in found}) / len(nearest)

    whole = recall()
    for share in ("ROUGH", "SETTLED"):
        monkeypatch.setattr(nearest_neighbours, share, 2)  # ends after the least number of rounds
    assert whole >= 0.9 and whole > recall()


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(20)] + [(50, i) for i in range(51, 60)] + [(70, 70), (90, 80), (80, 90), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {i: 0 for i in range(21)} | {i: 50 for i in range(50, 60)} | {80: 80, 90: 80}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
