"""Clusters and codebooks against plain versions that compare every vector with every entry."""

import hashlib

import numpy as np
import pytest

from salesmetrics.llm import clusters, codebooks

SCHEMA = "vec_id long, embedding array<float>, label int, n long, total string"


def odd_rows(width):
    """Rows that take no part, and two without a vec_id or label that do."""
    plain = [0.25] * width
    return [(-1, None, 1), (-2, [1.0] * (width - 1) + [None], 1), (-3, [float("nan")] * width, None),
            (-4, [1.0] * (width - 1) + [float("-inf")], 1), (None, plain, 1), (5000, plain, None), (5001, plain, None)]


def table(spark, rows, partitions=4):
    return spark.createDataFrame([(*r, 2, "x") for r in rows], SCHEMA).repartition(partitions)


def vectors(n, width, seed=3):
    """Grouped vectors with repeats, so that distances tie."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((9, width))
    points = centres[rng.integers(0, 9, n)] + rng.standard_normal((n, width)) * 0.2
    points[n // 2:n // 2 + n // 5] = points[0]
    points[:n // 8] = np.round(points[:n // 8])
    return points.astype(np.float32)


def integers(rows):
    return np.floor(np.array(rows, np.float32).astype(float) * 256).astype(np.int64)


def settle(points, centres, rounds):
    """Plain k-means: nearest centre (ties to the lower number), then floor of the mean."""
    nearest = lambda: ((points[:, None] - centres) ** 2).sum(axis=2)
    for _ in range(rounds):
        found = nearest().argmin(axis=1)
        centres = np.array([points[found == k].sum(axis=0) // (found == k).sum() if (found == k).any() else centres[k]
                            for k in range(len(centres))])
    return nearest().argmin(axis=1), nearest().min(axis=1), centres


@pytest.mark.parametrize("n, k", [(700, 40), (25, 40), (300, 3)])
def test_clusters_equal_plain_kmeans(spark, n, k):
    width = 16
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(vectors(n, width))] + odd_rows(width)
    short = [(6000, [1.0, 2.0], 1), (6001, [], 1)]
    got = clusters.cluster(table(spark, rows + short), k=k, width=width).collect()
    kept = [r for r in rows if r[0] is None or r[0] >= 0]
    points = integers([r[1] for r in kept])
    hashes = [hashlib.sha256(f"2:{r[0]}".encode()).hexdigest() if r[0] is not None else "z" for r in kept]
    first = np.argsort(hashes, kind="stable")[:k]
    found, distance, centres = settle(points, points[first], 5)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    want = [(r[0], int(c), int(d), int(distance[found == c].sum()), int(distance.sum()), digest[c])
            for r, c, d in zip(kept, found, distance)]
    order = lambda row: (row[0] is None, row)
    assert sorted(map(tuple, got), key=order) == sorted(want, key=order)


@pytest.mark.parametrize("n, chunk", [(900, 1 << 16), (900, 150), (30, 64)])
def test_codes_equal_plain_codebooks(spark, monkeypatch, n, chunk):
    monkeypatch.setattr(codebooks, "CHUNK_ROWS", chunk)
    width, parts = 8, 4
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(vectors(n, width))] + odd_rows(width)
    got = codebooks.compress(table(spark, rows), parts=parts).collect()
    kept = sorted((r for r in rows if r[0] is None or r[0] >= 0), key=lambda r: (r[0] is None, r[0]))
    cut = np.split(integers([r[1] for r in kept]), parts, axis=1)
    solved = [settle(points, points[:64], 2) for points in cut]
    error = sum(distance for _, distance, _ in solved)
    labels = {r[2]: sum(int(e) for e, other in zip(error, kept) if other[2] == r[2]) for r in kept}
    flat = ",".join(str(x) for _, _, book in solved for x in book.ravel().tolist())
    want = [(r[0], r[2], "".join(f"{found[i]:02x}" for found, _, _ in solved), int(error[i]), labels[r[2]],
             hashlib.sha256(flat.encode()).hexdigest()) for i, r in enumerate(kept)]
    order = lambda row: (row[0] is None, row[0])
    assert sorted(map(tuple, got), key=order) == sorted(want, key=order)


def test_vectors_of_several_lengths_count_as_padded(spark):
    rows = [(1, [0.5, 1.0, 1.5], 1), (2, [], 1), (3, [0.5], None)]
    got = {r.vec_id: r for r in codebooks.compress(table(spark, rows), parts=2).collect()}
    assert {i: r.error for i, r in got.items()} == {1: 0, 2: 0, 3: 0}
    assert {i: r.code for i, r in got.items()} == {1: "0000", 2: "0101", 3: "0201"}


def test_no_vectors(spark):
    for rows in ([], odd_rows(64)[:4]):
        assert clusters.cluster(table(spark, rows)).count() == 0
        assert codebooks.compress(table(spark, rows)).count() == 0


def test_curve_visits_neighbours(spark):
    """Along the curve, consecutive cells of a full grid touch each other."""
    for width, side in [(2, 16), (3, 8), (4, 4)]:
        cells = np.stack(np.meshgrid(*[np.arange(side)] * width), axis=-1).reshape(-1, width)
        # The grid's far corner scaled to the curve's own range keeps every cell whole.
        bits = min(16, 63 // width)
        scaled = np.append(cells * (1 << bits) // side, [[(1 << bits) - 1] * width], axis=0)
        order = codebooks.hilbert_order(scaled)
        path = cells[order[order < len(cells)]]
        assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
