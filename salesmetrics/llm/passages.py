"""Passages that several documents share, found with a sparse suffix array.

Of all word positions only those are kept whose following words have the
smallest hash of their neighbourhood.  The choice depends on content alone,
so equal passages keep the same positions, at least one in every
``min_words`` words.  The suffixes at these positions are sorted; neighbours
share the longest beginnings, and each is compared with its neighbours from
other documents, then to the left of the position.

Positions whose next words occur in one document only are dropped before the
sort, so unique text costs a hash for every 16 words or so.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesmetrics.llm.text import chunks, grams, raw_text, words
from salesmetrics.session import materialize

MIN_WORDS = 50
# Words hashed to choose a position.
GRAM_WORDS = 20
# Suffixes compared in one task.
TASK_SUFFIXES = 200_000

_SUFFIX = "gram long, right binary, left binary, doc_id long, at long"
_SPAN = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("other_id", pa.int64()),
                   ("gram", pa.int64()), ("right", pa.binary()), ("left", pa.binary()), ("at", pa.int64()),
                   ("task", pa.int64()), ("edge", pa.bool_())])


def anchors(texts: pa.Array, min_words: int = MIN_WORDS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Word hashes of each text, the positions kept, and the hashes of the words that follow them."""
    data, offsets = raw_text(texts)
    for first, last in chunks(offsets):
        hashes, _, _, at = words(data, offsets[first:last + 1])
        for start, end in zip(at[:-1], at[1:]):
            own = hashes[start:end]
            if len(own) < min_words:
                yield own, np.zeros(0, np.int64), np.zeros(0, np.int64)
                continue
            runs = grams(own, GRAM_WORDS)
            lowest = sliding_window_view(runs, min_words - GRAM_WORDS + 1).argmin(axis=1)
            kept = lowest + np.arange(len(lowest))
            kept = kept[np.append(True, kept[1:] != kept[:-1])]
            yield own, kept, runs[kept].view(np.int64)


def suffixes(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The kept suffixes of ``docs`` that begin like one of another document.

    Columns: gram (the beginning's hash), right and left (hashes of the words
    after and, going backwards, before it, as many as tell whether a passage
    is long enough), doc_id and at, the position in words.
    """
    context = min_words - GRAM_WORDS

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.unique(found) for _, _, found in anchors(batch.column(1), min_words)]
            ids = np.repeat(batch.column(0).to_numpy(), list(map(len, own)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(own)), pa.array(ids)], ["gram", "doc_id"])

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (own, kept, found) in enumerate(anchors(batch.column(1), min_words)):
                shared = np.frombuffer(batch.column(2)[row].values.to_numpy(), np.int64)
                some = np.isin(found, shared)
                short = (own >> np.uint64(32)).astype(">u4")
                ends = kept[some] + GRAM_WORDS
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[some]), pa.array([short[x:x + context].tobytes() for x in ends], pa.binary()),
                     pa.array([short[max(x - context, 0):x][::-1].tobytes() for x in kept[some]], pa.binary()),
                     pa.array([batch.column(0)[row].as_py()] * len(ends), pa.int64()), pa.array(kept[some])],
                    ["gram", "right", "left", "doc_id", "at"])

    texts = docs.where("doc_id is not null").select("doc_id", "text")
    begun = texts.mapInArrow(begin, "gram long, doc_id long")
    shared = (begun.groupBy("gram").agg(F.min("doc_id").alias("one"), F.max("doc_id").alias("other"))
              .where("one < other").select("gram"))
    by_doc = begun.join(shared, "gram").groupBy("doc_id").agg(F.collect_set("gram").alias("shared"))
    return texts.join(by_doc, "doc_id").select("doc_id", "text", "shared").mapInArrow(extend, _SUFFIX)


def _matrix(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of binary contexts, one row each, and their numbers of words."""
    rows = [x.as_buffer() for x in column]
    sizes = np.array([x.size // 4 for x in rows])
    out = np.zeros((len(rows), max(sizes.max(), 1)), np.uint32)
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.frombuffer(b"".join(rows), np.uint32)
    return out, sizes


def _common(contexts: tuple[np.ndarray, np.ndarray], one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Words that the contexts in rows ``one`` and ``other`` have in common from their beginning."""
    values, sizes = contexts
    differ = np.column_stack((values[one] != values[other], np.ones(len(one), bool)))
    return np.minimum(differ.argmax(axis=1), np.minimum(sizes[one], sizes[other]))


def _runs(doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Runs of rows of one document: each row's run, the runs' first rows, and the rows next to each row's run.

    The rows before the first run and after the last are -1 and the number of rows.
    """
    run = np.append(0, np.cumsum(np.diff(doc) != 0))
    firsts = np.flatnonzero(np.append(True, np.diff(run) != 0))
    return run, firsts, (firsts[run] - 1, np.append(firsts, len(doc))[run + 1])


def _neighbours(table: pa.Table, min_words: int, last: bool) -> pa.Table:
    """Repeated spans among sorted suffixes and, unless it is the ``last`` pass, the rows at both ends.

    Every row is compared with the nearest row before and after it that
    belongs to another document.  For the rows of the first and last run of
    one document, one of these lies in another task.  The outer rows of both
    runs and the rows next to them are marked as edge: among the edges of all
    tasks is the nearest row of another document for each of these runs.
    """
    doc, gram, at = (table[c].to_numpy() for c in ("doc_id", "gram", "at"))
    right, left = _matrix(table["right"].combine_chunks()), _matrix(table["left"].combine_chunks())
    run, firsts, beside = _runs(doc)
    row, found = np.arange(len(doc)), []
    for other in beside:
        one = row[(other >= 0) & (other < len(doc))]
        other = other[one]
        one, other = one[gram[one] == gram[other]], other[gram[one] == gram[other]]
        before, after = _common(left, one, other), _common(right, one, other)
        long = before + after + GRAM_WORDS >= min_words
        one, other, before, after = one[long], other[long], before[long], after[long]
        found.append((doc[one], at[one] - before, at[one] + GRAM_WORDS + after, doc[other]))
    spans = [pa.array(np.concatenate(x)) for x in zip(*found)]
    out = pa.Table.from_arrays(spans + [pa.nulls(len(spans[0]), x.type) for x in list(_SPAN)[4:]], schema=_SPAN)
    if last:
        return out
    edge = np.isin(row, [0, len(doc) - 1, firsts[:2][-1], (firsts[-1] - 1) % len(doc)])
    sent = (run == 0) | (run == run[-1]) | edge
    ends, task = table.filter(pa.array(sent)), TaskContext.get().partitionId()
    return pa.concat_tables([out, pa.Table.from_arrays(
        [ends["doc_id"], *[pa.nulls(len(ends), pa.int64())] * 3, *[ends[c] for c in ("gram", "right", "left", "at")],
         pa.array(np.full(len(ends), task)), pa.array(edge[sent])], schema=_SPAN)])


def _outside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For the task of every sorted edge row, the nearest rows of other documents that begin alike."""
    held = [x for x in batches if len(x)]
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        gram, task = table["gram"].to_numpy(), table["task"].to_numpy()
        for other in _runs(table["doc_id"].to_numpy())[2]:
            one = np.flatnonzero((other >= 0) & (other < len(gram)))
            one = one[gram[one] == gram[other[one]]]
            rows = table.take(pa.array(other[one]))
            yield from rows.set_column(0, "task", pa.array(task[one])).to_batches()


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of at least ``min_words`` words that also occur in another row's document.

    ``docs`` has doc_id and text; words are compared without regard to the
    case of A-Z and to white space.  One row per document and passage:
    doc_id, first_word (from 0), n_words and other_id, the smallest id found
    to hold part of it.  Passages that touch or overlap are one.

    Null, empty and shorter texts have no passages, nor have rows without
    doc_id.  Repetition inside one document, or in rows that repeat its
    doc_id, doesn't count.
    """
    found = materialize(suffixes(docs, min_words))
    tasks = max(1, -(-found.count() // TASK_SUFFIXES))
    order = ["gram", "right", "left", "doc_id", "at"]
    schema = ("doc_id long, start long, end long, other_id long, gram long, right binary, left binary, at long, "
              "task long, edge boolean")

    def compare(last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = [x for x in batches if len(x)]
            if held:
                yield from _neighbours(pa.Table.from_batches(held), min_words, last).to_batches(max_chunksize=10_000)
        return run

    inside = materialize(found.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
                         .mapInArrow(compare(False), schema))
    # Four rows of every task at most meet in one; the rows at a task's ends, which can be many, stay apart by task.
    ends = inside.where("start is null").select("task", *order, "edge")
    outside = (ends.where("edge").select("task", *order).repartition(1).sortWithinPartitions(*order)
               .mapInArrow(_outside, f"task long, {_SUFFIX}"))
    between = (ends.select("task", *order).unionByName(outside).repartition(tasks, "task").sortWithinPartitions(*order)
               .mapInArrow(compare(True), schema))
    spans = inside.where("start is not null").unionByName(between).select("doc_id", "start", "end", "other_id")
    before = W.partitionBy("doc_id").orderBy("start", "end").rowsBetween(W.unboundedPreceding, -1)
    begins = (F.col("start") > F.coalesce(F.max("end").over(before), F.lit(-1))).cast("int")
    passage = F.sum("begins").over(W.partitionBy("doc_id").orderBy("start", "end"))
    return (spans.withColumn("begins", begins).withColumn("passage", passage).groupBy("doc_id", "passage")
            .agg(F.min("start").alias("first_word"), (F.max("end") - F.min("start")).alias("n_words"),
                 F.min("other_id").alias("other_id")).drop("passage"))
