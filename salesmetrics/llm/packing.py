"""Packing documents into training sequences of equal token count and balanced attention cost.

Every document becomes its token ids plus one end-of-document id.  Each task
packs the documents of its own partition in groups of bounded size, so no
shuffle is needed and a lost task is simply run again.  Within a group,
pieces are taken in descending length and each goes to the sequence with the
lowest estimated cost that can still hold it; the cost of a piece of n tokens
is ``n + QUADRATIC * n^2`` (projections grow linearly, attention inside the
document quadratically).  A piece that fits nowhere whole is cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from salesmetrics.llm.text import chunks, raw_text
from salesmetrics.llm.tokens import Encoder

SEQUENCE_TOKENS = 2048
END_ID = 1
# Attention cost of a pair of tokens against the linear cost of one token.
QUADRATIC = 1 / 4096
# Tokens packed together: bounds a task's memory and the search for a sequence.
GROUP_TOKENS = 1 << 21
# Text encoded at once.
ENCODED_BYTES = 4 << 20

SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long, sequence_tokens long")


def sequence_sizes(tokens: int, capacity: int) -> list[int]:
    """Full sequences, then lengths that are powers of two, which hold ``tokens`` without padding."""
    full, rest = divmod(tokens, capacity)
    return [capacity] * full + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def assign(lengths: np.ndarray, capacity: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of every piece of one group.

    Documents longer than a sequence first give up whole sequences; the rest
    is assigned in descending length to the cheapest sequence with room.
    """
    whole = lengths // capacity
    sequence = 0
    for doc in np.flatnonzero(whole):
        for k in range(whole[doc]):
            yield int(doc), k * capacity, capacity, sequence, 0
            sequence += 1
    rest = lengths - whole * capacity
    room = np.array(sequence_sizes(int(rest.sum()), capacity), np.int64)
    size, cost = room.copy(), np.zeros(len(room))
    for doc in np.argsort(-rest, kind="stable"):
        start, left = int(whole[doc]) * capacity, int(rest[doc])
        while left:
            fits = room >= left
            at = int(np.argmin(np.where(fits, cost, np.inf))) if fits.any() else int(np.argmax(room))
            take = min(left, int(room[at]))
            yield int(doc), start, take, sequence + at, int(size[at] - room[at])
            room[at] -= take
            cost[at] += take + QUADRATIC * take * take
            start, left = start + take, left - take


def pack(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text) placed in sequences of ``capacity`` tokens.

    ``tokenizer`` is the path of a word-level BPE file for the ``tokenizers``
    library, readable on every executor.  One row per piece: doc_id; start,
    the document's ids before it; length; ids, packed as little-endian
    unsigned 32-bit values; doc_tokens with the end id; sequence_id; offset in
    the sequence; and sequence_tokens, the sequence's length.

    All sequences are full except the last few of a group, whose lengths are
    powers of two, so nothing needs padding.  A null or empty text is packed
    as its end id alone.  Repeated rows are packed as often as they occur, a
    null doc_id stays null, and an empty table gives no rows.
    """
    end = np.array([end_id], "<u4").tobytes()

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes]]]:
        encoder = Encoder(tokenizer)
        keys, ids, held = [], [], 0
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary()).fill_null(b"")
            _, at = raw_text(batch.column(1))
            for first, last in chunks(at, ENCODED_BYTES):
                found = [x + end for x in encoder.encode(texts[first:last].to_pylist())]
                keys += batch.column(0)[first:last].to_pylist()
                ids += found
                held += sum(map(len, found)) // 4
                if held >= GROUP_TOKENS:
                    yield keys, ids
                    keys, ids, held = [], [], 0
        if keys:
            yield keys, ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        for keys, ids in groups(batches):
            lengths = np.array([len(x) // 4 for x in ids], np.int64)
            doc, start, length, sequence, offset = np.array(list(assign(lengths, capacity)), np.int64).T
            pieces = [ids[d][4 * s:4 * (s + n)] for d, s, n in zip(doc, start, length)]
            tokens = np.bincount(sequence, length).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([keys[d] for d in doc], pa.int64()), pa.array(start), pa.array(length),
                 pa.array(pieces, pa.binary()), pa.array(lengths[doc]), pa.array(first + sequence),
                 pa.array(offset), pa.array(tokens[sequence])],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "sequence_tokens"])
            first += len(tokens)

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)
