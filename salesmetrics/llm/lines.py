"""Dropping lines that many documents repeat, such as navigation, notices and licence lines.

Lines are compared by a 128-bit hash of their key: the line without white
space at its ends, A-Z in lower case.  Hashes are counted over all documents
with partial sums inside the scan tasks, so a line found everywhere costs one
row per task; texts are shuffled once, to meet the list of their lines to drop.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmetrics.llm.text import WHITE_SPACE

MIN_CHARS = 10
MAX_DOCUMENTS = 1


def _line_hash(line: bytes, min_chars: int) -> bytes | None:
    """Hash of the line's key, or None for a key shorter than ``min_chars`` code points."""
    key = line.strip(WHITE_SPACE).lower()
    if len(key) < min_chars or not key.isascii() and len(key.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key)


def line_hashes(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(line_hash, doc_id) for every document and distinct line key of at least ``min_chars`` code points."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                found = {_line_hash(line, min_chars) for line in (text or b"").split(b"\n")} - {None}
                hashes += found
                ids += [doc] * len(found)
            yield pa.RecordBatch.from_arrays([pa.array(hashes, pa.binary()), pa.array(ids, pa.int64())],
                                             ["line_hash", "doc_id"])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        run, "line_hash binary, doc_id long")


def repeated_lines(held: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """(line_hash, first_doc) of the ``line_hashes`` found in more than ``max_documents`` documents.

    first_doc is the smallest doc_id holding the line.
    """
    by_line = (held if max_documents == 1 else held.distinct()).groupBy("line_hash")
    counted = by_line.agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"),
                          F.count(F.lit(1)).alias("documents"))
    # The smallest and largest id tell one document from several, even if rows repeat.
    many = F.col("first_doc") < F.col("last_doc") if max_documents == 1 else F.col("documents") > max_documents
    return counted.where(many).select("line_hash", "first_doc")


def _keeper(min_chars: int) -> Callable[[Column, Column], Column]:
    """A column function from a text and the hashes of its unwanted lines to what is left of it."""

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def keep(texts: pa.Array, unwanted: pa.Array) -> pa.Array:
        left, lines, dropped = [], [], []
        for text, gone in zip(texts.cast(pa.binary()).to_pylist(), unwanted.to_pylist()):
            parts, gone = (text or b"").split(b"\n"), set(gone or ())
            kept = [x for x in parts if _line_hash(x, min_chars) not in gone] if gone else parts
            left.append(b"\n".join(kept))
            lines.append(len(parts))
            dropped.append(len(parts) - len(kept))
        return pa.StructArray.from_arrays([pa.array(left, pa.binary()).cast(pa.string()), pa.array(lines, pa.int64()),
                                           pa.array(dropped, pa.int64())], ["text", "n_lines", "n_dropped"])

    return keep


def split_kept(docs: DataFrame, min_chars: int = MIN_CHARS, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """Every row of ``docs`` as column row, and what ``drop_repeated_lines`` leaves of its text as column kept."""
    held = line_hashes(docs, min_chars)
    unwanted = (held.join(repeated_lines(held, max_documents), "line_hash").where("doc_id <> first_doc")
                .groupBy("doc_id").agg(F.collect_set("line_hash").alias("unwanted")))
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    return (rows.join(unwanted, rows["row.doc_id"] == unwanted["doc_id"], "left")
            .select("row", _keeper(min_chars)(F.col("row.text"), F.col("unwanted")).alias("kept")))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS,
                        max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """Texts of ``docs`` with repeated lines removed from every document but the first that holds them.

    Texts are split at line feeds.  A line whose key has at least
    ``min_chars`` code points and occurs in more than ``max_documents``
    documents stays only in the smallest doc_id holding it, there as often as
    it occurs.  The other lines keep their order and spelling.  Columns:
    doc_id, text, n_lines (before dropping) and n_dropped.

    A null or empty text is one empty line and comes back empty.  Rows that
    repeat a doc_id count as one document; rows without doc_id keep all lines
    and don't count.  An empty table gives no rows.
    """
    return split_kept(docs, min_chars, max_documents).select("row.doc_id", "kept.*")


def without_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with all its columns after ``drop_repeated_lines``; n_chars, if there is one, is counted anew."""
    text = F.col("kept.text")
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return split_kept(docs, **options).select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
