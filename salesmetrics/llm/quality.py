"""Text quality from a regularised quadratic discriminant over document statistics.

Each class is a Gaussian over transformed statistics of whole texts.  Its
covariance is shrunk towards the pooled covariance and that one's diagonal,
and a text's score is the posterior from the two log densities:
Mahalanobis distances taken with Cholesky factors computed once per model.
Training needs only sums of the statistics and of their products, so every
labelled row counts and nothing but those sums leaves the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmetrics.llm.text import chunks, raw_text, words

# Share of a class covariance that comes from the pooled one, and from its diagonal.
POOLED, SPHERICAL = 0.1, 0.01
# Ordinary words and bytes added to every text, so that a few words aren't judged like a long text.
PRIOR_WORDS, PRIOR_BYTES = 5, 35

STATISTICS = ("log length", "word length", "capitals", "digits", "marks", "non-ASCII bytes", "line feeds",
              "distinct words", "word repeated at once", "words that end in a mark", "brackets and bars")


def _class_table() -> np.ndarray:
    """Per byte, which of the counted kinds it belongs to."""
    kinds = np.zeros((256, 6), np.float32)
    for byte in range(256):
        char = chr(byte)
        kinds[byte] = (65 <= byte <= 90, 48 <= byte <= 57, 33 <= byte <= 126 and not char.isalnum(),
                       byte >= 128, byte == 10, char in "|<>{}[]()")
    return kinds


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics per text; a null text counts as empty.

    Shares are taken to the square root, which spreads small ones.
    """
    data, offsets = raw_text(texts)
    kinds = _class_table()
    out = np.zeros((len(texts), len(STATISTICS)))
    for first, last in chunks(offsets):
        own = offsets[first:last + 1]
        hashes, starts, ends, at = words(data, own)
        part, bounds = data[own[0]:own[-1]], own - own[0]
        n_bytes, n_words = np.diff(bounds) + PRIOR_BYTES, np.diff(at) + PRIOR_WORDS
        doc = np.repeat(np.arange(last - first), np.diff(at))
        total = lambda x: np.bincount(doc, x, last - first)
        again = np.zeros(len(hashes), bool)
        again[1:] = (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])
        order = np.lexsort((hashes, doc))
        new = np.ones(len(hashes), bool)
        new[1:] = (np.diff(hashes[order]) != 0) | (np.diff(doc[order]) != 0)
        marked = kinds[part[ends - 1], 2] > 0 if len(ends) else new
        shares = np.empty((last - first, 6))
        for k in range(6):
            shares[:, k] = np.diff(np.concatenate(([0], np.cumsum(kinds[part, k] > 0)))[bounds]) / n_bytes
        rows = out[first:last]
        rows[:, 0] = np.log1p(np.diff(at))
        rows[:, 1] = np.log1p((total(ends - starts) + PRIOR_BYTES) / n_words)
        rows[:, 2:7] = np.sqrt(shares[:, :5])
        rows[:, 7] = np.log((np.bincount(doc[order], new, last - first) + PRIOR_WORDS) / n_words)
        rows[:, 8] = np.sqrt(total(again) / n_words)
        rows[:, 9] = np.sqrt(total(marked) / n_words)
        rows[:, 10] = np.sqrt(shares[:, 5])
    return out


@dataclass
class Discriminant:
    """Two Gaussians, for labels 0 and 1: log priors, means and inverse Cholesky factors."""

    priors: np.ndarray
    means: np.ndarray
    factors: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of statistics."""
        density = [prior + np.log(np.abs(np.diag(factor))).sum() - 0.5 * (((rows - mean) @ factor.T) ** 2).sum(axis=1)
                   for prior, mean, factor in zip(self.priors, self.means, self.factors)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def measure(docs: DataFrame) -> DataFrame:
    """(doc_id, measures) for every row of ``docs`` (doc_id, text): the statistics of the whole text, packed.

    They take a few bytes where the text may take many, so labels are joined with them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x.tobytes() for x in statistics(batch.column(1))], pa.binary())],
                ["doc_id", "measures"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, measures binary")


def _unpacked(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist())).reshape(-1, len(STATISTICS))


def fit(labelled: DataFrame) -> Discriminant:
    """The discriminant learned from every row of ``labelled`` (measures, quality 0 or 1).

    Rows with another or no label teach nothing.  A class without rows takes
    the other's place and both get equal priors, so all scores are 0.5 when
    there is nothing to tell the classes apart.
    """
    size = len(STATISTICS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, size + 1, size + 1))
        for batch in batches:
            label = np.array(batch.column(1).to_pylist(), np.int64)
            rows = np.column_stack((np.ones(len(label)), _unpacked(batch.column(0))))
            for k in (0, 1):
                sums[k] += rows[label == k].T @ rows[label == k]
        places = np.arange(sums.size)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(sums.ravel())], ["place", "value"])

    totals = (labelled.where("quality in (0, 1)").select("measures", F.col("quality").cast("int"))
              .mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas())
    sums = np.zeros((2, size + 1, size + 1))
    sums.ravel()[totals["place"].to_numpy(int)] = totals["value"].to_numpy()
    counts = sums[:, 0, 0]
    if not counts.all():
        sums[counts == 0] = sums.sum(axis=0) if counts.any() else np.eye(size + 1)
        counts = np.maximum(sums[:, 0, 0], 1)
    means = sums[:, 0, 1:] / counts[:, None]
    spread = sums[:, 1:, 1:] / counts[:, None, None] - means[:, :, None] * means[:, None, :]
    pooled = np.tensordot(counts / counts.sum(), spread, 1)
    scale = np.diag(np.diag(pooled) + 1e-6)
    factors = [np.linalg.inv(np.linalg.cholesky((1 - POOLED - SPHERICAL) * own + POOLED * pooled + SPHERICAL * scale))
               for own in spread]
    return Discriminant(np.log(counts / counts.sum()), means, np.array(factors))


def score(measured: DataFrame, model: Discriminant) -> DataFrame:
    """(doc_id, score) for every row of ``measured``: the probability that its quality is 1.

    Null and empty texts have a score too.  Rows may repeat, doc_id may be null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(model.score(_unpacked(batch.column(1))))], ["doc_id", "score"])

    return measured.select("doc_id", "measures").mapInArrow(run, "doc_id long, score double")
