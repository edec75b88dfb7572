"""Token ids of whole texts, with the ids of frequent words remembered.

A word-level BPE never merges across white space, so a text's ids are those
of its words in order.  Looking up words already seen is several times faster
than running the merges again.
"""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

# Words remembered per process; when it is full, further words are known only for their batch.
REMEMBERED_WORDS = 400_000

_SMALL = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_MARKS = bytes(x for x in range(33, 127) if not chr(x).isalnum())
_shared: dict[str, "Encoder"] = {}


def _stem(word: bytes) -> bytes:
    """The word without closing ASCII punctuation, if a Latin letter stands before it; else the word.

    Words that may hold the name of a special token, such as ``<|endoftext|>``, stay whole.
    """
    stem = word.rstrip(_MARKS)
    plain = stem[-1:].isalpha() or stem[-2:-1] == b"\xc3" and stem[-1] not in b"\x97\xb7"
    return stem if plain and b"<|" not in word else word


class Encoder:
    """Encodes UTF-8 texts with the tokenizer file at ``path``; one instance per process and path."""

    def __new__(cls, path: str) -> "Encoder":
        if path not in _shared:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            made = super().__new__(cls)
            made.tokenizer = Tokenizer.from_file(path)
            made.known = {}
            _shared[path] = made
        return _shared[path]

    def _learn(self, words: set[bytes]) -> list[bytes]:
        """Look up new words; closing punctuation after a letter is always a token run of its own."""
        stems = {w: _stem(w) for w in words}
        tails = {w[len(s):] for w, s in stems.items()} - {b""}
        new = list((set(stems.values()) | tails).difference(self.known))
        found = self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in new],
                                                 add_special_tokens=False)
        for word, ids in zip(new, found):
            self.known[word] = np.array(ids.ids, "<u4").tobytes()
        rest = [w for w in words if w not in self.known]
        for word in rest:
            stem = stems[word]
            self.known[word] = self.known[stem] + self.known[word[len(stem):]]
        return new + rest

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit values."""
        words = [text.translate(_SMALL).split() for text in texts]
        learnt = self._learn(set().union(*words).difference(self.known))
        ids = [b"".join(map(self.known.__getitem__, w)) for w in words]
        if len(self.known) > REMEMBERED_WORDS:
            for word in learnt:
                del self.known[word]
        return ids
