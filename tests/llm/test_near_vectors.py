"""Near copies among vectors against all pairs compared by numpy."""

import numpy as np
import pytest

from ledgerlens.llm.near_vectors import near_vectors
from ledgerlens.sources.tables import read_table
from frames import data_dir


def all_pairs(rows, least=0.9):
    """Per row (id, number of links, smallest id reachable), from every pair of usable vectors."""
    usable = [i for i, (_, v) in enumerate(rows) if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    near = np.zeros((len(rows), len(rows)), bool)
    if usable:
        points = np.array([rows[i][1] for i in usable], dtype=np.float64)
        points /= np.abs(points).max(axis=1, keepdims=True)
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        near[np.ix_(usable, usable)] = points @ points.T >= least
    np.fill_diagonal(near, False)
    component = [r[0] for r in rows]
    changed = True
    while changed:
        changed = False
        for i, j in zip(*np.nonzero(near)):
            if component[j] < component[i]:
                component[i], changed = component[j], True
    return sorted((r[0], int(n), c, r[0] == c) for r, n, c in zip(rows, near.sum(axis=1), component))


def made_up_vectors(kind):
    """Vectors made up for the test: scattered ones, tight and loose groups, and chains."""
    draw = np.random.default_rng(7)
    scattered = draw.normal(size=(150, 8))
    centres = draw.normal(size=(5, 8))
    tight = centres[draw.integers(0, 5, 200)] + draw.normal(size=(200, 8)) * 0.02
    loose = centres[draw.integers(0, 5, 250)] + draw.normal(size=(250, 8)) * 0.4
    turns = np.arange(60) * 0.3
    chain = np.pad(np.stack([np.cos(turns), np.sin(turns)], axis=1), ((0, 0), (0, 6)))
    parts = {"scattered": [scattered], "tight": [tight], "all": [scattered, tight, loose, chain, tight[:40]]}[kind]
    vectors = np.concatenate(parts)
    return [(int(i), v.tolist()) for i, v in zip(draw.permutation(len(vectors)), vectors)]


@pytest.mark.parametrize("kind, zone_rows, pivots", [("all", 40, 30), ("tight", 25, 8), ("scattered", 20, 50)])
def test_links_equal_all_pairs(spark, kind, zone_rows, pivots):
    rows = made_up_vectors(kind)
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), zone_rows=zone_rows, most_pivots=pivots)
    assert sorted(tuple(r) for r in found.collect()) == all_pairs(rows)


def test_odd_vectors_and_clashing_columns(spark):
    rows = [(1, [1.0, 0.0]), (2, None), (3, []), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [None, 1.0]), (7, [2.0, 0.1]),
            (8, [-1.0, 0.0]), (9, [float("inf"), 1.0]), (10, [1e-300, 0.0]), (1, [1.0, 0.0])]
    wide = spark.createDataFrame([(*r, "x", "y") for r in rows], "vec_id long, embedding array<double>, key string, zone string")
    assert sorted(tuple(r) for r in near_vectors(wide).collect()) == all_pairs(rows)
    assert near_vectors(wide.limit(0)).count() == 0


def test_one_large_group_is_counted_without_comparing(spark):
    draw = np.random.default_rng(3)
    vectors = np.ones(16) + draw.normal(size=(20_000, 16)) * 0.02
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = near_vectors(rows).selectExpr("min(n_links)", "max(n_links)", "max(component_id)").first()
    assert tuple(found) == (19_999, 19_999, 0)


def test_sample_tables(spark):
    for scale in ("sf0.001", "odd"):
        table = read_table(spark, data_dir(scale), "embeddings")
        rows = [(r["vec_id"], r["embedding"]) for r in table.collect()]
        assert sorted(tuple(r) for r in near_vectors(table).collect()) == all_pairs(rows)
