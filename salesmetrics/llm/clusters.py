"""Exact k-means over integer vectors, searched through a vantage-point tree of the centroids.

Every round builds a tree over the current centroids and broadcasts it.  A
vector visits the tree's nodes in the order of their least possible distance
and stops when no open node can hold a centroid as near as the nearest one
found, so most vectors are compared with few centroids.  Only sums per
centroid leave the tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmetrics.llm.integers import finite, to_integers
from salesmetrics.session import materialize

LEAF_CENTROIDS = 4
# Distances are compared as doubles; this share of them covers the rounding of both sides.
ROUNDING = 1e-14


@dataclass
class Node:
    """Centroids that a search compares on arrival, and the subtrees around the first of them."""

    members: np.ndarray
    children: list[tuple[int, float, float]]  # node number, least and greatest distance from the vantage point


def squared(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer rows from one point."""
    apart = points - centre
    return np.einsum("ij,ij->i", apart, apart)


def vantage_tree(centroids: np.ndarray) -> list[Node]:
    """A tree whose inner nodes split the other centroids by their distance from the node's own one."""
    nodes: list[Node] = []

    def grow(members: np.ndarray) -> int:
        at = len(nodes)
        if len(members) <= LEAF_CENTROIDS:
            nodes.append(Node(members, []))
            return at
        nodes.append(Node(members[:1], []))
        away = np.sqrt(squared(centroids[members[1:]], centroids[members[0]]))
        order = np.argsort(away, kind="stable")
        for half in np.array_split(order, 2):
            # The farthest one becomes the next vantage point: distances from a rim point differ most.
            child = grow(members[1:][half[::-1]])
            nodes[at].children.append((child, away[half[0]], away[half[-1]]))
        return at

    grow(np.arange(len(centroids)))
    return nodes


def nearest(points: np.ndarray, centroids: np.ndarray, tree: list[Node]) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centroid, the smaller number among equally near ones, and its squared distance."""
    found = np.zeros(len(points), np.int64)
    distance = np.full(len(points), np.iinfo(np.int64).max)
    least = np.full((len(points), len(tree)), np.inf)  # of every open node; infinite for all others
    least[:, 0] = 0
    active = np.arange(len(points))
    while len(active):
        nodes = least[active].argmin(axis=1)
        # Equally far nodes stay open: they may hold a centroid with a smaller number.
        open_ = least[active, nodes] <= np.sqrt(distance[active].astype(float))
        active, nodes = active[open_], nodes[open_]
        for number in np.unique(nodes):
            rows, node = active[nodes == number], tree[number]
            bound = least[rows, number]
            least[rows, number] = np.inf
            for member in node.members:
                exact = squared(points[rows], centroids[member])
                better = (exact < distance[rows]) | (exact == distance[rows]) & (member < found[rows])
                found[rows[better]], distance[rows[better]] = member, exact[better]
            away = np.sqrt(exact)  # from the vantage point, an inner node's only member
            for child, low, high in node.children:
                gap = np.maximum(low - away, away - high) - ROUNDING * (away + high)
                least[rows, child] = np.maximum(bound, gap)
    return found, distance


def cluster(vectors: DataFrame, k: int = 40, rounds: int = 5, width: int = 64, seed: int = 2) -> DataFrame:
    """The cluster of every vector, its squared distance from the centroid, and sums of these distances.

    ``vectors`` has ``vec_id`` and ``embedding``.  Vectors that are null, hold
    null or non-finite components or don't have exactly ``width`` components are
    left out.  The first centroids are the k vectors with the smallest SHA-256
    of ``<seed>:<vec_id>``; rows that share a vec_id are ordered by their
    components, and rows without one come last.  With fewer than k vectors there
    are as many centroids as vectors; without any the result is empty.  Repeated
    rows count, and are returned, as often as they occur.
    """
    kept = vectors.select("vec_id", "embedding").where(finite(F.col("embedding")) & (F.size("embedding") == width))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(draw.asc_nulls_last(), "embedding").limit(k).toArrow()
    centroids = to_integers(first["embedding"], width)
    context = kept.sparkSession.sparkContext

    for _ in range(rounds):
        shared = context.broadcast((centroids, vantage_tree(centroids)))

        def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros(shared.value[0].shape, np.int64), np.zeros(len(shared.value[0]), np.int64)
            for batch in batches:
                points = to_integers(batch["embedding"], width)
                found, _ = nearest(points, *shared.value)
                np.add.at(sums, found, points)
                counts += np.bincount(found, minlength=len(counts))
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({
                "cluster": np.repeat(used, width), "position": np.tile(np.arange(width), len(used)),
                "total": sums[used].ravel(), "n": np.repeat(counts[used], width)})

        moved = (kept.select("embedding").mapInArrow(totals, "cluster long, position long, total long, n long")
                 .groupBy("cluster", "position").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow())
        at = moved["cluster"].to_numpy(), moved["position"].to_numpy()
        centroids = centroids.copy()
        centroids[at] = moved["total"].to_numpy() // moved["n"].to_numpy()
        shared.unpersist()

    shared = context.broadcast((centroids, vantage_tree(centroids)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, distance = nearest(to_integers(batch["embedding"], width), *shared.value)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(found, pa.int32()), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    assigned = materialize(kept.mapInArrow(assign, "vec_id long, cluster int, distance long"))
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [(number, inertia[number], sum(inertia.values()),
                hashlib.sha256(",".join(map(str, row)).encode()).hexdigest())
               for number, row in enumerate(centroids.tolist()) if number in inertia]
    clusters = kept.sparkSession.createDataFrame(
        digests, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # At most k rows are broadcast.
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
