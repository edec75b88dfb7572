import re
from collections import defaultdict

from salesmetrics.llm import mixing

from tests.llm.corpus import ODD, documents, prose


def targets(sizes):
    """Shares by weight, filled up step by step."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights = {s: 1 + k % 3 for k, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        level = (total - sum(3 * sizes[s] for s in full)) / max(sum(weights[s] for s in sizes if s not in full), 1)
        more = {s for s in sizes if s not in full and weights[s] * level > 3 * sizes[s]}
        if not more:
            return {s: 3 * sizes[s] if s in full else weights[s] * level for s in sizes}
        full |= more


def sources(rows):
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    return sizes


ROWS = [(*r[:2], None if k % 2 else "odd") for k, r in enumerate(ODD[:6])] + [
    (100 + k, prose(k, 3 + 29 * k % 80), ["hot", "hot", "hot", "é", "Z", "small"][k % 6] if k % 60 else "tiny") for k in range(600)]


def test_sources_reach_their_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_DOCS", 20)
    got = mixing.mix(documents(spark, ROWS)).collect()
    assert len(got) == len(ROWS)
    sizes = sources(ROWS)
    want, taken = targets(sizes), defaultdict(int)
    for r in got:
        assert r.source_size == sizes[r.source] and abs(r.target - want[r.source]) < 1e-6
        assert 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in sizes)
    again = mixing.mix(documents(spark, ROWS, partitions=7)).collect()
    assert sorted(got, key=str) == sorted(again, key=str)


def test_the_mixture_holds_what_was_taken(spark):
    docs = documents(spark, ROWS)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    held, taken = defaultdict(int), {r.doc_id: r.taken for r in mixing.mix(docs).collect() if r.doc_id is not None}
    originals = {r[0]: r[1] for r in ROWS}
    for r in mixed.collect():
        held[r.doc_id] += len(r.text.split())
        assert originals[r.doc_id].lstrip().startswith(r.text.strip()) and r.n_chars == len(r.text)
    assert held == {doc: n for doc, n in taken.items() if n}


def test_leading_white_space_takes_no_word(spark):
    texts = ["\n one two three four five", "\t\x0b one two three four five", "  one two three four five"]
    docs = documents(spark, [(k, texts[k % 3], "ab"[k % 2]) for k in range(8)])
    taken = {r.doc_id: r.taken for r in mixing.mix(docs).collect()}
    assert any(n % 5 for n in taken.values())
    held = defaultdict(int)
    for r in mixing.mixed_documents(docs).collect():
        held[r.doc_id] += len(r.text.split())
    assert held == {doc: n for doc, n in taken.items() if n}


def test_nothing_to_mix(spark):
    assert mixing.mix(documents(spark, [])).count() == 0
    assert [r.taken for r in mixing.mix(documents(spark, [(1, None), (2, " ")])).collect()] == [0, 0]
