import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from salesmetrics.llm import packing
from salesmetrics.llm.queries import word_bpe
from salesmetrics.llm.tokens import Encoder

from tests.llm.corpus import ODD, documents, prose


def test_encoder_equals_the_tokenizer():
    plain = Tokenizer.from_file(word_bpe(os.environ["TOKENIZER_DIR"]))
    texts = [prose(3, 500), "It's 12.5% of (them), isn't it?! É, è. x×. <|endoftext|>. a<|endoftext|>.", "", " \n",
             "“Quoted,” she said…", "İx Σας. 中文, ok."]
    for text, ids in zip(texts, Encoder(word_bpe()).encode([t.encode() for t in texts])):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_every_id_lies_in_one_piece_and_sequences_are_full(spark):
    rows = ODD + [(100 + k, prose(k, 5 + 37 * k % 900)) for k in range(120)]
    pieces = packing.pack(documents(spark, rows), word_bpe(), capacity=256).collect()
    texts = defaultdict(list)
    for doc, text in rows:
        texts[doc].append(text or "")
    encoder, by_doc, by_sequence = Encoder(word_bpe()), defaultdict(dict), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].setdefault(p.start, []).append(bytes(p.ids))
        by_sequence[p.sequence_id].append((p.offset, p.length, p.sequence_tokens))
        assert len(p.ids) == 4 * p.length
    for doc, own in texts.items():
        want = encoder.encode([own[0].encode()])[0] + np.array([packing.END_ID], "<u4").tobytes()
        total = sum(len(x) for ids in by_doc[doc].values() for x in ids)
        assert total == len(want) * len(own)
        if len(own) == 1:
            assert b"".join(by_doc[doc][s][0] for s in sorted(by_doc[doc])) == want
    for own in by_sequence.values():
        end = 0
        for offset, length, tokens in sorted(own):
            assert offset == end
            end += length
        assert end == tokens and (tokens == 256 or tokens & (tokens - 1) == 0)


def test_long_documents_are_spread_over_cheap_sequences():
    placed = list(packing.assign(np.array([600, 600, 200, 200, 200, 200]), 1000))
    assert {s for d, _, _, s, _ in placed if d == 0} != {s for d, _, _, s, _ in placed if d == 1}


def test_empty_table(spark):
    assert packing.pack(documents(spark, []), word_bpe()).count() == 0
