"""Vectors as integers, so that sums and distances are exact and come out alike on any cluster.

A component x counts as the integer floor(256 * x).  Components beyond 2^14 in
size count as 2^14 of that sign, which keeps sums of squared distances within 64 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmetrics.llm.vectors import padded, to_matrix

STEPS = 256
LARGEST = 1 << 22


def finite(embedding: Column) -> Column:
    """Whether an array column isn't null and holds finite numbers only; an empty array does."""
    number = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(number, F.lit(False))


def to_integers(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column as integers, with zeros after the end of vectors shorter than ``width``."""
    if not len(column):
        return np.zeros((0, width), np.int64)
    scaled = np.floor(padded(to_matrix(column), width) * STEPS)
    return np.clip(scaled, -LARGEST, LARGEST).astype(np.int64)
