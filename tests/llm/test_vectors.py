import numpy as np
import pytest

from salesmetrics.llm import near_vectors, neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, n long, copies string"


def table(spark, vectors, first=0):
    odd = [(None, [1.0, 0.0]), (-1, None), (-2, [0.0, 0.0]), (-3, [1.0, None]), (-4, [float("nan"), 1.0]),
           (-5, [float("inf"), 1.0]), (-6, [])]
    rows = [(first + k, list(map(float, v))) for k, v in enumerate(vectors)] + odd
    return spark.createDataFrame([(*r, 1, 2, "x") for r in rows], SCHEMA)


@pytest.fixture
def clustered():
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((12, 24))
    points = np.concatenate([c + 0.3 * rng.standard_normal((n, 24)) * rng.random((n, 1))
                             for c, n in zip(centres, range(3, 60, 5))] + [rng.standard_normal((80, 24)), centres[:3], centres[:3]])
    return points.astype(np.float32).astype(float)


def test_nearest_equal_brute_force(spark, clustered, monkeypatch):
    monkeypatch.setattr(neighbours, "CANDIDATE_ROWS", 90)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 7)
    vectors = table(spark, clustered)
    got = neighbours.search(vectors, vectors.where("vec_id % 20 = 0 or vec_id < 0"), 5).collect()
    ids, want = np.arange(len(clustered)), []
    for q in ids[::20]:
        scores = (clustered * clustered[q]).sum(axis=1)
        scores[q] = -np.inf
        best = np.lexsort((ids, -scores))[:5]
        want += [(int(q), rank, int(v)) for rank, v in enumerate(best, 1)]
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in got) == want
    assert all(abs(r.score - clustered[r.query_id] @ clustered[r.vec_id]) < 1e-9 for r in got)


def test_fewer_candidates_than_asked_for(spark):
    vectors = table(spark, np.eye(4))
    assert neighbours.search(vectors, vectors, 20).count() == 4 * 3
    assert neighbours.search(vectors.limit(0), vectors.limit(0), 20).count() == 0


def test_links_equal_brute_force(spark, clustered, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 70)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_duplicates(table(spark, clustered)).collect()}
    unit = clustered / np.linalg.norm(clustered, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    group = np.arange(len(near))
    while not np.array_equal(new := np.where(near, group, len(near)).min(axis=1), group):
        group = new
    want = {k: (int(near[k].sum()) - 1, int(group[k]), bool(group[k] == k)) for k in range(len(near))}
    assert got == want | {k: (0, k, True) for k in range(-6, 0)}
    assert max(n for n, _, _ in want.values()) > 20


def test_no_vectors(spark):
    assert near_vectors.near_duplicates(table(spark, []).limit(0)).count() == 0
    assert near_vectors.near_duplicates(table(spark, [])).count() == 6
