"""Nearest neighbours by inner product, searched with one-bit codes.

Vectors are rotated at random and reduced to the signs of their components.
The bits and two scalars per vector give an unbiased estimate of its inner
product with any query, and a bound that the error exceeds only rarely.
Whatever could still be among the nearest by that bound is scored again
from the original vectors in double precision.

Queries and candidates meet block by block; each block of candidates sends
on only its nearest few per query.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesmetrics.llm.vectors import Side, blocks, compare, component_type, padded, to_matrix, usable

# Every block of one kind is sent to all of the other, so larger ones make for fewer copies.
CANDIDATE_ROWS, QUERY_ROWS = 16_384, 16_384
# Code bits per component: more bits tighten the bound.
BITS = 4
# Standard deviations that the error bound allows for.
DEVIATIONS = 3.0
# Queries whose estimates are held in memory at once.
_STRIP = 128

FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


@cache
def _rotation(width: int) -> np.ndarray:
    """Orthonormal columns that turn ``width`` components into ``BITS`` times as many."""
    noise = np.random.default_rng(3).standard_normal((width * BITS, width))
    return np.linalg.qr(noise)[0].T.copy()


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, estimate factor and error factor of every row.

    With b the signs and q the rotated query, factor * (b . q) estimates the
    inner product, and error times the query's length bounds its error.
    """
    turned = vectors @ _rotation(vectors.shape[1])
    size = np.linalg.norm(vectors, axis=1)
    reach = np.abs(turned).sum(axis=1)  # b . rotated vector
    width = turned.shape[1]
    match = np.minimum(reach / (size * np.sqrt(width)), 1)
    error = size * np.sqrt(1 - match ** 2) / match * DEVIATIONS / np.sqrt(width - 1 or 1)
    return np.packbits(turned > 0, axis=1), size ** 2 / reach, error


def nearest(queries: np.ndarray, own: np.ndarray, ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray,
            factor: np.ndarray, error: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, id, score) of the ``k`` best candidates of every query; ``own`` has the queries' ids."""
    width = vectors.shape[1] * BITS
    signs = np.unpackbits(codes, axis=1, count=width).astype(np.float32) * 2 - 1
    found: list[tuple[np.ndarray, ...]] = []
    for at in range(0, len(queries), _STRIP):
        strip = queries[at:at + _STRIP]
        estimates = (strip @ _rotation(vectors.shape[1])).astype(np.float32) @ signs.T * factor.astype(np.float32)
        for row, (query, estimate) in enumerate(zip(strip, estimates), at):
            estimate[ids == own[row]] = -np.inf
            bound = np.linalg.norm(query) * error
            if len(ids) > k:
                first = np.argpartition(-estimate, k - 1)[:k]
                first = first[ids[first] != own[row]]
                least = (vectors[first] * query).sum(axis=1).min() if len(first) == k else -np.inf
                chosen = np.flatnonzero((estimate + bound >= least - 1e-9) & (ids != own[row]))
            else:
                chosen = np.flatnonzero(ids != own[row])
            scores = (vectors[chosen] * query).sum(axis=1)
            best = np.lexsort((ids[chosen], -scores))[:k]
            found.append((np.full(len(best), row), ids[chosen][best], scores[best]))
    return tuple(map(np.concatenate, zip(*found)))


def search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for every row of ``queries`` (both vec_id, embedding).

    Columns: query_id, rank from 1, vec_id and score, the inner product in
    double precision; equal scores go to the smaller vec_id.  A query's own
    id is no candidate.  Fewer candidates than ``k`` all come back.  Repeated
    rows count once; rows without vec_id or a usable vector take no part.
    """
    keep = F.col("vec_id").isNotNull() & usable(F.col("embedding"))
    unique = lambda df: df.where(keep).select("vec_id", "embedding").dropDuplicates(["vec_id"])

    kinds = component_type(vectors), component_type(queries)

    def pack_candidates(table: pa.Table) -> dict[str, bytes]:
        matrix = to_matrix(table["embedding"])
        codes, factor, error = encode(matrix)
        return {"ids": table["vec_id"].to_numpy().tobytes(), "vectors": matrix.astype(kinds[0]).tobytes(), "codes": codes.tobytes(),
                "scalars": np.concatenate((factor, error)).tobytes()}

    def pack_queries(table: pa.Table) -> dict[str, bytes]:
        return {"ids": table["vec_id"].to_numpy().tobytes(), "vectors": to_matrix(table["embedding"]).astype(kinds[1]).tobytes()}

    def run(candidates: Side, asking: Side) -> pa.Table:
        ids, own = np.frombuffer(candidates["ids"], np.int64), np.frombuffer(asking["ids"], np.int64)
        near = np.frombuffer(candidates["vectors"], kinds[0]).reshape(len(ids), -1).astype(np.float64)
        asked = np.frombuffer(asking["vectors"], kinds[1]).reshape(len(own), -1).astype(np.float64)
        codes = np.frombuffer(candidates["codes"], np.uint8).reshape(len(ids), -1)
        factor, error = np.frombuffer(candidates["scalars"]).reshape(2, -1)
        if asked.shape[1] != near.shape[1]:
            width = max(asked.shape[1], near.shape[1])
            asked, near = padded(asked, width), padded(near, width)
            codes, factor, error = encode(near)
        row, found, scores = nearest(asked, own, ids, near, codes, factor, error, k)
        return pa.table({"query_id": own[row], "vec_id": found, "score": scores}, FOUND)

    candidates, n_candidates = blocks(unique(vectors), CANDIDATE_ROWS, pack_candidates,
                                      ["ids", "vectors", "codes", "scalars"])
    asking, n_asking = blocks(unique(queries), QUERY_ROWS, pack_queries, ["ids", "vectors"])
    found = compare(candidates, asking, n_candidates, n_asking, run, FOUND, "query_id long, vec_id long, score double")
    order = W.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
