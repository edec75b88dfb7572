"""Embedding tables cut into blocks, so that whole blocks can be compared as matrices.

A vector takes part if it isn't null, all its components are finite numbers
and one of them isn't zero.  Shorter vectors count as padded with zeros.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def usable(embedding: Column) -> Column:
    """Whether an array column holds a vector that can be compared."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of a list column as a matrix of doubles, zeros after shorter rows."""
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(rows.offsets.to_numpy())
    values = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (lengths == lengths[0]).all():
        return values.reshape(len(rows), lengths[0])
    out = np.zeros((len(rows), lengths.max()))
    out[np.arange(lengths.max()) < lengths[:, None]] = values
    return out


def component_type(vectors: DataFrame) -> type:
    """The narrowest type that holds the table's components exactly, to send vectors in."""
    single = isinstance(vectors.schema["embedding"].dataType.elementType, T.FloatType)
    return np.float32 if single else np.float64


def padded(matrix: np.ndarray, width: int) -> np.ndarray:
    """The matrix with zero columns added up to ``width``."""
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1]))) if matrix.shape[1] < width else matrix


def blocks(vectors: DataFrame, rows: int, pack: Callable[[pa.Table], dict[str, bytes]],
           names: list[str]) -> tuple[DataFrame, int]:
    """One row per block of about ``rows`` vectors, chosen by a hash of vec_id, and the number of blocks.

    ``pack`` turns a block's table (vec_id, embedding and whatever else
    ``vectors`` has) into the binary columns ``names``.
    """
    count = max(1, -(-vectors.count() // rows))

    def run(table: pa.Table) -> pa.Table:
        packed = pack(table)
        return pa.table({"block": table["block"][:1]} | {x: pa.array([packed[x]], pa.binary()) for x in names})

    numbered = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(count)))
    return numbered.groupBy("block").applyInArrow(
        run, "block long, " + ", ".join(f"{name} binary" for name in names)), count


Side = dict[str, memoryview]
Comparison = Callable[[Side, Side], pa.Table]


def _with_partner(table: pa.Table, run: Comparison, itself: bool, nothing: pa.Table) -> pa.Table:
    """``run`` on the two blocks of a group, or ``nothing`` if hashing left one of them empty."""
    names = [c for c in table.column_names if c not in ("a", "b", "place")]
    sides = {place: {c: memoryview(table[c][at].as_buffer()) for c in names if table[c][at].is_valid}
             for at, place in enumerate(table["place"].to_pylist())}
    if itself and table["a"][0] == table["b"][0]:
        return run(sides[0], sides[0])
    return run(sides[0], sides[1]) if len(sides) == 2 else nothing


def _every(count: int) -> Column:
    """A row for each block number below ``count``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))


def compare(left: DataFrame, right: DataFrame, n_left: int, n_right: int, run: Comparison,
            schema: pa.Schema, spark_schema: str) -> DataFrame:
    """``run`` on every pair of a block of ``left`` and a block of ``right``, each pair in a group of its own."""

    def spread(side: DataFrame, place: int, others: int) -> DataFrame:
        tile = ("a", "b") if place == 0 else ("b", "a")
        return (side.withColumnRenamed("block", tile[0]).withColumn("place", F.lit(place))
                .withColumn(tile[1], _every(others)))

    rows = spread(left, 0, n_right).unionByName(spread(right, 1, n_left), allowMissingColumns=True)
    return rows.groupBy("a", "b").applyInArrow(
        lambda table: _with_partner(table, run, False, schema.empty_table()), spark_schema)


def compare_within(side: DataFrame, count: int, run: Comparison, schema: pa.Schema, spark_schema: str) -> DataFrame:
    """``run`` on every unordered pair of blocks of ``side``, and on every block with itself (the same object)."""
    rows = (side.withColumn("other", _every(count))
            .withColumn("a", F.least("block", "other")).withColumn("b", F.greatest("block", "other"))
            .withColumn("place", (F.col("block") > F.col("other")).cast("int")).drop("block", "other"))
    return rows.groupBy("a", "b").applyInArrow(
        lambda table: _with_partner(table, run, True, schema.empty_table()), spark_schema)
