"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A run of three letters is
bound into one vector by multiplying its letters' vectors, each permuted by
its place in the run; a text is the sum (bundle) of its runs, and a language
the sum of its texts.  A text gets the language with the largest cosine.

Bundling is linear, so a language's vector follows from its run counts: only
counts are summed over the corpus, at most ``SYMBOLS ** 3`` per language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmetrics.llm.text import chunks, raw_text

UNKNOWN = "und"
DIMENSIONS = 1024
# 0 stands for anything but letters, 1 to 26 for a to z; other letters share the last five.
SYMBOLS = 32
RUNS = SYMBOLS ** 3


@cache
def _symbols() -> np.ndarray:
    """Symbol of every code point, upper and lower case alike."""
    table = np.zeros(0x110000, np.int16)
    for point in range(len(table)):
        if chr(point).isalpha():
            small = ord(chr(point).lower()[0])
            table[point] = small - 96 if 97 <= small <= 122 else 27 + small % 5
    return table


@cache
def _run_vectors() -> np.ndarray:
    """Bound vector of every run of three symbols."""
    letters = np.random.default_rng(5).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
    first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
    return (first[:, None, None] * second[None, :, None] * letters[None, None]).reshape(RUNS, DIMENSIONS)


def _runs(texts: pa.Array) -> Iterator[np.ndarray]:
    """Codes of the runs of each text; none for a text without letters.

    Whatever stands between letters counts as one blank, and a text begins
    and ends with one.
    """
    data, offsets = raw_text(texts)
    for first, last in chunks(offsets):
        part = data[offsets[first]:offsets[last]].tobytes().decode("utf-8", "replace")
        points = np.frombuffer(part.encode("utf-32-le"), np.uint32)
        lengths = np.add.reduceat(
            np.append((data[offsets[first]:offsets[last]] & 0xC0) != 0x80, False).astype(np.int64),
            offsets[first:last] - offsets[first]) if len(points) else np.zeros(last - first, np.int64)
        lengths[offsets[first + 1:last + 1] == offsets[first:last]] = 0
        ends = np.cumsum(lengths)
        symbols = _symbols()[points]
        for start, end in zip(ends - lengths, ends):
            own = np.concatenate(([0], symbols[start:end], [0])).astype(np.int32)
            own = own[(own > 0) | np.append(True, own[:-1] > 0)]
            if len(own) < 3:
                yield np.zeros(0, np.int32)
            else:
                own = own if own[-1] == 0 else np.append(own, 0)
                yield own[:-2] * SYMBOLS ** 2 + own[1:-1] * SYMBOLS + own[2:]


def fit(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages in order and their unit vectors, learned from every row of ``docs`` (text, lang).

    Each text weighs the same whatever its length.  Rows with a null lang, or
    without letters, teach nothing; without any others there are no languages.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, runs in zip(batch.column(1).to_pylist(), _runs(batch.column(0))):
                if len(runs):
                    total = totals.setdefault(lang, np.zeros(RUNS))
                    total += np.bincount(runs, minlength=RUNS) / len(runs)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(total[seen])],
                ["lang", "run", "weight"])

    weights = (docs.where("lang is not null").select("text", "lang").mapInArrow(run, "lang string, run long, weight double")
               .groupBy("lang", "run").agg(F.sum("weight").alias("weight")).toPandas())
    langs = sorted(weights["lang"].unique())
    profiles = np.zeros((len(langs), DIMENSIONS))
    for at, lang in enumerate(langs):
        own = weights[weights["lang"] == lang].sort_values("run")
        profiles[at] = own["weight"].to_numpy() @ _run_vectors()[own["run"].to_numpy()]
    return langs, profiles / np.linalg.norm(profiles, axis=1, keepdims=True)


def classifier(model: tuple[list[str], np.ndarray]) -> Callable[[Column], Column]:
    """A column function from texts to (lang_pred, score), as ``predict`` describes them."""
    langs, profiles = model

    @F.arrow_udf("lang_pred string, score double")
    def classify(texts: pa.Array) -> pa.Array:
        vectors, found, scores = _run_vectors(), [], []
        for runs in _runs(texts):
            if not len(runs) or not langs:
                found.append(UNKNOWN)
                scores.append(0.0)
                continue
            counts = np.bincount(runs, minlength=RUNS)
            seen = np.flatnonzero(counts)
            bundle = counts[seen].astype(np.float32) @ vectors[seen].astype(np.float32)
            cosines = profiles @ bundle / max(float(np.linalg.norm(bundle)), 1e-12)
            best = int(np.argmax(cosines))
            found.append(langs[best])
            scores.append(float(min(max(cosines[best], 0), 1)))
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang_pred", "score"])

    return classify


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs`` (doc_id, text), from the whole text.

    score is the cosine with the chosen language's vector, 0 at least; equal
    cosines give the language first in order.  A text that is null or has no
    letter gets ``und`` and 0, as does every text if the model knows no
    language.  Rows may repeat, doc_id may be null.
    """
    found = docs.select("doc_id", classifier(model)(F.col("text")).alias("found"))
    return found.select("doc_id", "found.lang_pred", "found.score")


def identified(docs: DataFrame, model: tuple[list[str], np.ndarray], languages: Sequence[str] | None = None,
               min_score: float = 0.22, min_chars: int = 100) -> DataFrame:
    """The rows of ``docs`` in one of ``languages``, by default any that the model knows.

    A text in a language that the model never learned, or one of random letters,
    gets the least unlike language with a low score, so texts below
    ``min_score`` go.  Texts of fewer than ``min_chars`` characters score low in
    any language and only go if they have no letters or another language.
    """
    found = classifier(model)(F.col("text"))
    wanted = found["lang_pred"].isin(list(model[0] if languages is None else languages))
    return docs.where(wanted & ((found["score"] >= min_score) | (F.length("text") < min_chars)))
