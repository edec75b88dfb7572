"""SentencePiece ids of whole texts, with the bytes of the text that every piece stands for.

A text is first normalised: the longest prefix that the model's character map
knows is replaced, again and again, while the source byte of every normalised
character is kept.  Each piece covers a run of normalised characters, and so a
run of source bytes.  Pieces never reach over the start of a word, so words
are encoded one by one and frequent ones remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from salesmetrics.llm.text import chunks, raw_text

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# Words remembered per process, and their most characters; others are known only for their batch.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 200_000, 50

_shared: dict[str, "Codec"] = {}


def byte_starts(text: str) -> np.ndarray:
    """The first UTF-8 byte of every character, and the number of bytes at the end."""
    data = np.frombuffer(text.encode(), np.uint8)
    return np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))


class CharacterMap:
    """A model's compiled character map: replaces the longest prefix it knows at every place."""

    def __init__(self, replacements: dict[str, str]):
        self.replacements = replacements
        lengths: dict[str, set[int]] = {}
        for known in replacements:
            lengths.setdefault(known[0], set()).add(len(known))
        self.lengths = {first: sorted(sizes, reverse=True) for first, sizes in lengths.items()}
        self.first = re.compile("[" + "".join(map(re.escape, lengths)) + "]") if lengths else None

    def apply(self, text: str) -> tuple[str, np.ndarray]:
        """The mapped text, and for each of its characters (and its end) the source character it starts from."""
        parts, starts, done = [], [], 0
        at = self.first.search(text) if self.first else None
        while at:
            start = at.start()
            prefixes = (text[start:start + n] for n in self.lengths[text[start]])
            known = next((prefix for prefix in prefixes if prefix in self.replacements), None)
            if known:
                new = self.replacements[known]
                parts += [text[done:start], new]
                starts += [np.arange(done, start), np.full(len(new), start)]
                done = start + len(known)
            at = self.first.search(text, done if known else start + 1)
        parts.append(text[done:])
        starts.append(np.arange(done, len(text) + 1))
        return "".join(parts), np.concatenate(starts)


class Codec:
    """Encodes and decodes with the model file at ``path``; one instance per process and path."""

    def __new__(cls, path: str) -> "Codec":
        if path not in _shared:
            _shared[path] = super().__new__(cls)
            _shared[path]._load(path)
        return _shared[path]

    def _load(self, path: str) -> None:
        self.processor = SentencePieceProcessor(model_file=path)
        model = sentencepiece_model_pb2.ModelProto.FromString(self.processor.serialized_model_proto())
        pieces = [p.piece for p in model.pieces]
        if (not model.trainer_spec.byte_fallback or model.trainer_spec.treat_whitespace_as_suffix
                or not model.normalizer_spec.escape_whitespaces
                or any(SPACE in piece.lstrip(SPACE) for piece in pieces)):
            raise ValueError("the model must have byte fallback and word starts marked by a space before them")
        rules = model.normalizer_spec
        compiled = SentencePieceNormalizer(normalizer_spec=rules).Decompile() if rules.precompiled_charsmap else {}
        self.map, self.trims, self.prefixed = CharacterMap(dict(compiled)), rules.remove_extra_whitespaces, rules.add_dummy_prefix
        # Byte pieces hold one byte of a character; all others hold whole characters.
        self.byte = np.array([self.processor.is_byte(n) for n in range(len(pieces))])
        self.continues = np.array([b and 0x80 <= int(p[3:5], 16) < 0xC0 for p, b in zip(pieces, self.byte)])
        self.length = np.where(self.byte, 0, [len(p) for p in pieces]).astype(np.int32)
        # Words reach this one normalised, so it takes them as they are.
        model.normalizer_spec.Clear()
        model.normalizer_spec.add_dummy_prefix = model.normalizer_spec.remove_extra_whitespaces = False
        self.words = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.known: dict[str, bytes] = {}

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The text that the model sees, and the source byte at which each of its characters (and its end) starts."""
        new, starts = self.map.apply(text)
        if self.trims:
            space = np.frombuffer(new.encode("utf-32-le"), np.uint32) == ord(" ")
            follows = np.concatenate([[True], space[:-1]]) if len(space) else space
            kept = np.flatnonzero(~(space & follows))
            starts = np.append(starts[kept], starts[-1])
            new = "".join(map(new.__getitem__, kept)).replace(" ", SPACE).rstrip(SPACE)
            starts = starts[:len(new) + 1]
        if self.prefixed and new:
            new, starts = SPACE + new, np.concatenate([starts[:1], starts])
        return new.replace(" ", SPACE), byte_starts(text)[starts]

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Each text's ids, and the first and the end byte of the source that each piece stands for."""
        normal = [self.normalise(text) for text in texts]
        words = [WORD.findall(new) for new, _ in normal]
        learnt = list(set().union(*words).difference(self.known))
        found = self.words.encode(learnt, num_threads=1)
        ids = np.fromiter(chain.from_iterable(found), np.int32).tobytes()
        bounds = np.cumsum([0, *map(len, found)]) * 4
        for word, start, end in zip(learnt, bounds.tolist(), bounds[1:].tolist()):
            self.known[word] = ids[start:end]
        for (_, starts), own in zip(normal, words):
            ids = np.frombuffer(b"".join(map(self.known.__getitem__, own)), np.int32)
            length = self.length[ids]
            if not length.all():
                # A character spelled in bytes belongs to the last of them.
                length += self.byte[ids] & ~np.append(self.continues[ids[1:]], False)
            at = starts[np.cumsum(np.append(0, length))]
            yield ids, at[:-1], at[1:]
        full = len(self.known) > REMEMBERED_WORDS
        for word in learnt:
            if full or len(word) > REMEMBERED_LENGTH:
                del self.known[word]


def encode(documents: DataFrame, model: str) -> DataFrame:
    """The ids of every text, closed by the end id, and the source bytes of each piece.

    ``model`` is the path of a model that spells unknown characters in bytes and
    marks the start of words by a space before them; others are refused.
    ``documents`` has ``doc_id`` and ``text``; other columns are left out.  A null
    text counts as empty and has only the end id.  Texts of any length are encoded
    whole.  Rows are independent: repeated rows and ids and null ids come back as
    they are.  Bytes that aren't UTF-8 count as U+FFFD.

    Returns ``doc_id``, ``ids``, ``starts`` and ``ends``: piece k stands for the
    bytes from ``starts[k]`` up to ``ends[k]`` of the UTF-8 text.  The end id
    stands for the empty run at its end.  A character that is spelled in byte
    pieces belongs to the last of them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(model)
        close = np.array([codec.processor.eos_id()], np.int32)
        for batch in batches:
            data, offsets = raw_text(batch["text"])
            for first, last in chunks(offsets):
                texts = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(offsets[first:last], offsets[first + 1:last + 1])]
                columns = [], [], []
                for ids, starts, ends in codec.encode(texts):
                    end = ends[-1:] if len(ends) else np.zeros(1, np.int64)
                    for column, values in zip(columns, [(ids, close), (starts, end), (ends, end)]):
                        column.append(np.concatenate(values).astype(np.int32))
                bounds = pa.array(np.cumsum([0, *map(len, columns[0])]), pa.int32())
                lists = [pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(c))) for c in columns]
                yield pa.RecordBatch.from_arrays([batch["doc_id"][first:last], *lists], ["doc_id", "ids", "starts", "ends"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, ids array<int>, starts array<int>, ends array<int>")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the text that the ids spell; null ids spell an empty one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(model)
        for batch in batches:
            # One text at a time: Python's integers take ten times the room of a column's.
            texts = [codec.processor.decode(ids.values.to_numpy().tolist() if ids.is_valid else [])
                     for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(texts, pa.string())],
                                             ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
