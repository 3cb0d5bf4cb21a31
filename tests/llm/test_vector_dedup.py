"""Near-duplicate vectors against the cosines of all pairs."""

import numpy as np
import pytest

from shopstar.llm import vector_dedup
from shopstar.llm.vector_dedup import bucket_plan, near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def all_pairs(rows, threshold):
    """``vec_id -> (links, smallest reachable id)`` from every pair's cosine."""
    def usable(v):
        return v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)

    ids = [i for i, v, _ in rows if usable(v)]
    longest = max(len(v) for _, v, _ in rows if v is not None)
    x = np.array([np.pad(np.float32(v).astype(float), (0, longest - len(v))) for _, v, _ in rows if usable(v)])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= threshold
    out = {i: (0, i) for i, _, _ in rows}
    label = np.array(ids)
    for _ in range(len(ids)):
        label = np.where(near, label, max(ids)).min(axis=1)
    out.update({i: (int(n) - 1, int(c)) for i, n, c in zip(ids, near.sum(axis=1), label)})
    return out


def clustered_rows(n, seed, dims=24):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((n // 8, dims))
    rows = []
    for i in range(n):
        v = centres[rng.integers(len(centres))] + rng.uniform(0, 0.5) * rng.standard_normal(dims)
        rows.append((i * 3, (v * rng.uniform(0.01, 100)).astype(np.float32).tolist(), 1))
    rows += [(10_000 + i, rows[5][1], 2) for i in range(20)]  # equal vectors
    rows += [(20_000, None, 1), (20_001, [0.0] * dims, 1), (20_002, [1.0, None], 1), (20_003, [float("nan")] * dims, 1),
             (20_004, [float("inf")] + [1.0] * (dims - 1), 1), (20_005, [], 1), (20_006, [1.0, 2.0], 1), (20_007, [2.0, 4.0], 1)]
    return rows


def found(spark, rows):
    got = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    return {r.vec_id: (r.n_links, r.component_id) for r in got}


def test_equals_all_pairs(spark):
    rows = clustered_rows(600, 1)
    want = all_pairs(rows, 0.95)
    assert len([1 for n, _ in want.values() if n]) > 100
    assert found(spark, rows) == want


def test_equals_all_pairs_over_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "TILE", 150)
    monkeypatch.setattr(vector_dedup, "STRIP", 40)
    rows = clustered_rows(500, 2)
    assert found(spark, rows) == all_pairs(rows, 0.95)


def test_equals_all_pairs_with_buckets(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "SENDING", 1)
    assert bucket_plan(600, 0.95)[0] > 3
    rows = clustered_rows(500, 3)
    assert found(spark, rows) == all_pairs(rows, 0.95)


def test_small_tables_are_compared_in_full_and_large_ones_in_buckets():
    assert bucket_plan(10_000, 0.95) == (0, 1)
    planes, ways = bucket_plan(100_000_000, 0.95)
    assert planes >= 10 and ways < 100


@pytest.mark.parametrize("rows", [[], [(4, None, 1)], [(4, [1.0], 1)]])
def test_empty_and_single(spark, rows):
    assert found(spark, rows) == {4: (0, 4) for _ in rows}


def test_other_columns_do_not_matter(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0]), (2, [2.0, 0.0])], "vec_id long, embedding array<double>")
    rows = rows.selectExpr("*", "5 as id", "6 as vector", "7 as bucket", "8 as copies")
    assert sorted(map(tuple, near_duplicate_vectors(rows).collect())) == [(1, 1, 1), (2, 1, 1)]
