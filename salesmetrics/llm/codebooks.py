"""Vectors compressed to one codebook entry per part, with codebooks learned exactly.

Each vector is cut into equal parts, and every part position has a codebook of
its own.  The tasks keep their parts as flat blocks of neighbours along a
Hilbert curve, each with its bounding box and the sum of its points.  In every
round a block's box rules out the entries that are nearest to none of its
points.  Blocks left with one entry add their stored sum to it; the points of
the others are compared with the block's few remaining entries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmetrics.llm.integers import finite, to_integers
from salesmetrics.session import materialize

# Vectors that are sorted together, and points of a block: more vectors give tighter boxes.
CHUNK_ROWS = 1 << 16
BLOCK_POINTS = 64


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """Row numbers in the order in which a Hilbert curve through their bounding box meets the rows."""
    width = min(points.shape[1], 63)
    bits = min(16, 63 // width)
    low = points.min(axis=0)
    spread = max(int((points.max(axis=0) - low).max()), 1)
    at = ((points - low)[:, :width] * ((1 << bits) - 1) // spread).T.copy()
    # Undo the turns and reflections of the curve's cells, from the largest cells to the smallest.
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in range(width):
            upper = at[axis] >> level & 1 == 1
            swapped = np.where(upper, 0, (at[0] ^ at[axis]) & below)
            at[0] ^= np.where(upper, below, swapped)
            at[axis] ^= swapped
    for axis in range(1, width):
        at[axis] ^= at[axis - 1]
    turned = np.zeros_like(at[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(at[-1] >> level & 1 == 1, (1 << level) - 1, 0)
    at ^= turned
    place = np.zeros_like(at[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(width):
            place = place << 1 | at[axis] >> level & 1
    return np.argsort(place, kind="stable")


class Blocks:
    """The parts of a chunk of vectors at one position, in blocks of neighbours."""

    def __init__(self, points: np.ndarray):
        """``points`` are in curve order; the last block is filled up with copies of its last point."""
        self.count = len(points)
        filled = np.pad(points, ((0, -self.count % BLOCK_POINTS), (0, 0)), "edge")
        self.blocks = filled.reshape(-1, BLOCK_POINTS, points.shape[1])
        self.low, self.high = self.blocks.min(axis=1), self.blocks.max(axis=1)
        starts = np.arange(0, self.count, BLOCK_POINTS)
        self.sums = np.add.reduceat(points, starts)
        self.sizes = np.diff(starts, append=self.count)

    def shortlists(self, book: np.ndarray) -> np.ndarray:
        """Per block and entry, whether the entry may be nearest to a point of the block."""
        below, above = self.low[:, None] - book, book - self.high[:, None]
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        most = (np.maximum(-below, -above) ** 2).sum(axis=2)
        return least <= most.min(axis=1, keepdims=True)

    def nearest(self, book: np.ndarray, wanted: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry and squared distance of every point in the wanted blocks; ties go to the lower entry."""
        blocks, lists = self.blocks[wanted], lists[wanted]
        found = np.zeros(blocks.shape[:2], np.int64)
        distance = np.full(blocks.shape[:2], np.iinfo(np.int64).max)
        for entry in np.flatnonzero(lists.any(axis=0)):
            rows = np.flatnonzero(lists[:, entry])
            apart = blocks[rows] - book[entry]
            exact = np.einsum("ijk,ijk->ij", apart, apart)
            better = exact < distance[rows]
            found[rows] = np.where(better, entry, found[rows])
            distance[rows] = np.where(better, exact, distance[rows])
        return found, distance

    def totals(self, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum and number of the points nearest to each entry."""
        lists = self.shortlists(book)
        decided = lists.sum(axis=1) == 1
        sums, counts = np.zeros(book.shape, np.int64), np.zeros(len(book), np.int64)
        only = lists[decided].argmax(axis=1)
        np.add.at(sums, only, self.sums[decided])
        np.add.at(counts, only, self.sizes[decided])
        rest = np.flatnonzero(~decided)
        found, _ = self.nearest(book, rest, lists)
        real = np.arange(BLOCK_POINTS) < self.sizes[rest, None]
        np.add.at(sums, found[real], self.blocks[rest][real])
        counts += np.bincount(found[real], minlength=len(book))
        return sums, counts

    def codes(self, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry and squared distance of every point, in curve order."""
        found, distance = self.nearest(book, np.arange(len(self.blocks)), self.shortlists(book))
        return found.ravel()[:self.count], distance.ravel()[:self.count]


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows of a task in tables of ``size`` rows or somewhat more."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= size:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """The codebook entries of every vector and the squared distance that they leave.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Vectors that are
    null or hold null or non-finite components are left out; shorter ones count
    as padded with zeros, up to the longest one's length and a multiple of
    ``parts``.  The codebooks start from the vectors with the smallest vec_id;
    rows that share one are ordered by their components, and rows without one
    come last.  With fewer vectors than ``entries`` the codebooks are as short;
    without any the result is empty.  Repeated rows count, and are returned, as
    often as they occur.

    Returns ``vec_id``, ``label``, ``code`` (two hexadecimal digits per part),
    ``error``, ``label_error`` (the errors of all rows with that label, nulls
    being one label) and ``codebooks_sha256``.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    kept = vectors.select("vec_id", "label", "embedding").where(finite(F.col("embedding")))
    longest = kept.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(-(-longest // parts), 1)
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).toArrow()
    books = to_integers(first["embedding"], parts * width).reshape(-1, parts, width).swapaxes(0, 1)
    context = kept.sparkSession.sparkContext

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, CHUNK_ROWS):
            orders, laid = [], []
            for points in np.split(to_integers(chunk["embedding"], parts * width), parts, axis=1):
                orders.append(hilbert_order(points).astype(np.uint32))
                laid.append(points[orders[-1]].astype(np.int32))
            names = ["vec_id", "label"]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(chunk)], pa.int32()), chunk[name].combine_chunks())
                     for name in names]
            yield pa.RecordBatch.from_arrays(
                [*lists, pa.array([np.stack(orders).tobytes()]), pa.array([np.stack(laid).tobytes()])],
                ["vec_ids", "labels", "orders", "points"])

    label = vectors.schema["label"].dataType.simpleString()
    chunks = materialize(kept.mapInArrow(
        lay_out, f"vec_ids array<long>, labels array<{label}>, orders binary, points binary"))

    def parts_of(points: pa.Scalar) -> Iterator[Blocks]:
        laid = np.frombuffer(points.as_buffer(), np.int32).reshape(parts, -1, width)
        return (Blocks(mine.astype(np.int64)) for mine in laid)

    for _ in range(rounds):
        shared = context.broadcast(books)

        def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros(shared.value.shape, np.int64), np.zeros(shared.value.shape[:2], np.int64)
            for batch in batches:
                for points in batch["points"]:
                    for part, blocks in enumerate(parts_of(points)):
                        more, n = blocks.totals(shared.value[part])
                        sums[part] += more
                        counts[part] += n
            part, entry = np.nonzero(counts)
            yield pa.RecordBatch.from_pydict({
                "part": np.repeat(part, width), "entry": np.repeat(entry, width),
                "position": np.tile(np.arange(width), len(part)),
                "total": sums[part, entry].ravel(), "n": np.repeat(counts[part, entry], width)})

        place = ["part", "entry", "position"]
        moved = (chunks.select("points").mapInArrow(
            totals, "part long, entry long, position long, total long, n long")
            .groupBy(*place).agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow())
        books = books.copy()
        books[tuple(moved[name].to_numpy() for name in place)] = moved["total"].to_numpy() // moved["n"].to_numpy()
        shared.unpersist()

    shared = context.broadcast(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digits = np.array([f"{n:02x}" for n in range(256)], "S2")
        for batch in batches:
            for row, points in enumerate(batch["points"]):
                orders = np.split(np.frombuffer(batch["orders"][row].as_buffer(), np.uint32), parts)
                error = np.zeros(len(orders[0]), np.int64)
                codes = np.zeros((len(error), parts), "S2")
                for part, blocks in enumerate(parts_of(points)):
                    found, distance = blocks.codes(shared.value[part])
                    error[orders[part]] += distance
                    codes[orders[part], part] = digits[found]
                text = codes.view(f"S{2 * parts}").ravel().astype(str)
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_ids"][row].values, batch["labels"][row].values, pa.array(text.tolist(), pa.string()),
                     pa.array(error)], ["vec_id", "label", "code", "error"])

    coded = materialize(chunks.mapInArrow(encode, f"vec_id long, label {label}, code string, error long"))
    errors = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(errors, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "label", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
