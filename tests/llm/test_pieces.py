import os
import random

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from salesmetrics.llm import pieces, queries
from tests.llm.corpus import ODD, documents, prose


@pytest.fixture(scope="module", params=[None, "nfkc", "nmt_nfkc_cf"])
def model(request, tmp_path_factory):
    """The public model as it is, and with character maps that replace, join and drop characters."""
    if request.param is None:
        return queries.piece_bpe()
    made = sentencepiece_model_pb2.ModelProto.FromString(open(queries.piece_bpe(), "rb").read())
    made.normalizer_spec.ParseFromString(SentencePieceNormalizer(rule_name=request.param).serialized_normalizer_spec())
    made.normalizer_spec.add_dummy_prefix = made.normalizer_spec.remove_extra_whitespaces = True
    made.normalizer_spec.escape_whitespaces = True
    path = os.path.join(tmp_path_factory.mktemp("models"), "mapped.model")
    with open(path, "wb") as file:
        file.write(made.SerializeToString())
    return path


def test_ids_spans_and_texts_equal_the_library(spark, model):
    rng = random.Random(4)
    signs = " ▁ \t\na bAé中\U0001f600\0<s>ß①ｃ́é　the  "
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 14))) for _ in range(3000)] + ["</s> a", "x" * 5000]
    rows = ODD + [(100 + i, text) for i, text in enumerate(texts)]
    encoded = pieces.encode(documents(spark, rows), model)
    found = sorted((r.doc_id or 0, r.ids, list(zip(r.starts, r.ends))) for r in encoded.collect())
    library = SentencePieceProcessor(model_file=model)
    want = []
    for doc_id, text in rows:
        mapped, at = library.encode_as_offset_mapping(text or ""), pieces.byte_starts(text or "")
        spans = [(int(at[a]), int(at[b])) for a, b in mapped["offsets"]]
        end = spans[-1][1] if spans else 0
        want.append((doc_id or 0, mapped["ids"] + [library.eos_id()], spans + [(end, end)]))
    assert found == sorted(want)
    texts = {r.doc_id or 0: r.text for r in pieces.decode(encoded, model).collect()}
    assert texts == {doc_id or 0: library.decode(library.encode(text or "")) for doc_id, text in rows}


def test_words_beyond_those_remembered(spark, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_WORDS", 10)
    codec, library = pieces.Codec(queries.piece_bpe()), SentencePieceProcessor(model_file=queries.piece_bpe())
    for seed in range(5):
        texts = [prose(seed, 40), prose(seed + 1, 3), ""]
        assert [ids.tolist() for ids, _, _ in codec.encode(texts)] == library.encode(texts)


def test_no_documents(spark):
    assert pieces.decode(pieces.encode(documents(spark, ODD).limit(0), queries.piece_bpe()), queries.piece_bpe()).count() == 0
