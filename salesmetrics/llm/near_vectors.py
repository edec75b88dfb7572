"""Near-duplicate vectors: all pairs whose cosine reaches a threshold, and the groups they form.

Vectors of length one are rounded to 8-bit integers with a scale each, and
blocks of them multiplied as integer matrices.  The length of each vector's
rounding error is known, which bounds the error of every product.  Only pairs
whose bounds include the threshold are computed again in double precision.

Equal vectors are compared once.  A pair of blocks returns link counts and
just enough links to keep its groups connected, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmetrics.llm.vectors import Side, blocks, compare_within, component_type, padded, to_matrix, usable
from salesmetrics.operators.baskets import connected_components
from salesmetrics.session import materialize

BLOCK_ROWS = 8_192
# Rows multiplied at once.
_STRIP = 512

# A row with b is a link between a and b, one without counts the links of a in a pair of blocks.
_FOUND = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("n", pa.int64())])


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit rows, their scales, and the length of what rounding lost of each row."""
    scale = np.abs(vectors).max(axis=1) / 127
    whole = np.rint(vectors / scale[:, None])
    return whole.astype(np.int8), scale, np.linalg.norm(vectors - whole * scale[:, None], axis=1)


def links(left: np.ndarray, right: np.ndarray, threshold: float) -> Iterator[tuple[int, np.ndarray]]:
    """First row and matrix of links for strips of ``left`` (unit rows) against all of ``right``.

    For unit x, y with rounded x', y': x.y - x'.y' = x'.(y - y') + (x - x').y,
    which is at most |x'| lost(y) + lost(x).
    """
    (a, scale_a, lost_a), (b, scale_b, lost_b) = quantise(left), quantise(right)
    b = b.astype(np.float32).T  # products of 8-bit values summed this way stay exact below 2^24
    exact = left.shape[1] * 127 ** 2 < 1 << 24
    for at in range(0, len(left), _STRIP):
        rows = a[at:at + _STRIP].astype(np.float32 if exact else np.float64)
        near = (rows @ b) * scale_a[at:at + _STRIP, None] * scale_b
        doubt = (1 + lost_a[at:at + _STRIP, None]) * lost_b + lost_a[at:at + _STRIP, None] + 1e-12
        linked = near - doubt >= threshold
        for i, j in zip(*_chunks_of(np.nonzero(~linked & (near + doubt >= threshold)))):
            linked[i, j] = (left[at + i] * right[j]).sum(axis=1) >= threshold
        yield at, linked


def _chunks_of(pairs: tuple[np.ndarray, np.ndarray], size: int = 1 << 16) -> tuple[list[np.ndarray], ...]:
    return tuple([x[at:at + size] for at in range(0, len(x), size)] for x in pairs)


class Groups:
    """Groups of rows as they are joined by links; ``join`` tells which links were needed."""

    def __init__(self, size: int):
        self.group = np.arange(size)

    def join(self, row: int, others: np.ndarray) -> np.ndarray:
        """Join ``row`` with ``others``; the others whose links connect groups that were apart."""
        groups = self.group[others]
        if (groups == self.group[row]).all():
            return others[:0]
        apart, first = np.unique(groups, return_index=True)
        needed = others[first[apart != self.group[row]]]
        self.group[np.isin(self.group, apart)] = self.group[row]
        return needed


def near_duplicates(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """How many rows each row of ``vectors`` (vec_id, embedding) is linked with, and its group.

    Two rows are linked when their cosine is at least ``threshold``.
    Columns: vec_id, n_links, component_id (the smallest vec_id reachable by
    links, itself included) and kept (whether that is its own).

    Vectors that are null, zero, or hold null or non-finite components have
    no links.  Rows that repeat a vec_id are linked like any others if their
    vectors are.  Rows without vec_id are left out.
    """
    rows = vectors.where("vec_id is not null").select("vec_id", "embedding")
    # 128 bits tell equal vectors; adding zero makes -0.0 and 0.0 the same.
    plain = F.transform("embedding", lambda x: x + F.lit(0).cast("float"))
    keyed = rows.where(usable(F.col("embedding"))).select(
        "vec_id", F.xxhash64(plain).alias("k1"), F.xxhash64(F.lit(1), plain).alias("k2"))
    copies = materialize(keyed.groupBy("k1", "k2").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies")))
    distinct = (copies.select(F.col("first_id").alias("vec_id"), "copies", "k1", "k2")
                .join(rows.where(usable(F.col("embedding"))), "vec_id")
                .where((F.xxhash64(plain) == F.col("k1")) & (F.xxhash64(F.lit(1), plain) == F.col("k2")))
                .dropDuplicates(["vec_id", "k1", "k2"]).select("vec_id", "embedding", "copies"))

    kind = component_type(vectors)

    def pack(table: pa.Table) -> dict[str, bytes]:
        return {"ids": table["vec_id"].to_numpy().tobytes(), "copies": table["copies"].to_numpy().tobytes(),
                "vectors": to_matrix(table["embedding"]).astype(kind).tobytes()}

    def unit(packed: memoryview, rows: int) -> np.ndarray:
        matrix = np.frombuffer(packed, kind).reshape(rows, -1).astype(np.float64)
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)  # lengths of very small or large vectors stay finite
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    def run(one: Side, other: Side) -> pa.Table:
        (ids, copies_a), (others, copies_b) = (
            (np.frombuffer(x["ids"], np.int64), np.frombuffer(x["copies"], np.int64)) for x in (one, other))
        left, right = unit(one["vectors"], len(ids)), unit(other["vectors"], len(others))
        width = max(left.shape[1], right.shape[1])
        itself, shift = one is other, 0 if one is other else len(ids)
        groups = Groups(len(ids) + (0 if itself else len(others)))
        counts, back, edges = np.zeros(len(ids), np.int64), np.zeros(len(others), np.int64), []
        for at, linked in links(padded(left, width), padded(right, width), threshold):
            if itself:
                linked[np.arange(len(linked)), at + np.arange(len(linked))] = False
            counts[at:at + len(linked)] = linked @ copies_b
            if not itself:
                back += copies_a[at:at + len(linked)] @ linked
            for row in np.flatnonzero(linked.any(axis=1)):
                edges += [(ids[at + row], others[x - shift])
                          for x in groups.join(at + row, np.flatnonzero(linked[row]) + shift)]
        total = np.concatenate((counts, back)) if not itself else counts
        named = np.concatenate((ids, others)) if not itself else ids
        some = np.flatnonzero(total)
        a, b = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table([pa.array(np.concatenate((named[some], a))),
                         pa.array(np.concatenate((np.zeros(len(some), np.int64), b)),
                                  mask=np.arange(len(some) + len(b)) < len(some)),
                         pa.array(np.concatenate((total[some], np.zeros(len(b), np.int64))))], schema=_FOUND)

    packed, count = blocks(distinct, BLOCK_ROWS, pack, ["ids", "copies", "vectors"])
    found = materialize(compare_within(packed, count, run, _FOUND, "a long, b long, n long"))
    counts = found.where("b is null").groupBy(F.col("a").alias("first_id")).agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("b is not null").select("a", "b")).select(
        F.col("node").alias("first_id"), "component")
    known = copies.join(counts, "first_id", "left").join(groups, "first_id", "left").select(
        "k1", "k2", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first_id").alias("component_id"))
    linked = keyed.join(known, ["k1", "k2"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable(F.col("embedding"))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
