import random
import re

import numpy as np
import pytest

from salesmetrics.llm import jaccard

from tests.llm.corpus import ODD, documents, prose


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def brute_force(rows):
    sets = {doc: shingles(text) for doc, text in rows if doc is not None}
    group = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and 100 * both >= 75 * len(sets[a] | sets[b]) and both and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {doc: new if g == old else g for doc, g in group.items()}
    return {(doc, len(s), group[doc]) for doc, s in sets.items()}


def edited(text, rng, changes):
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = "edit" + str(rng.random())[2:8]
    return " ".join(words)


@pytest.mark.parametrize("region_shingles", [jaccard.REGION_SHINGLES, 600])
def test_groups_equal_brute_force(spark, region_shingles):
    """Small regions and regions too large for a task give the same groups."""
    rng, rows = random.Random(4), list(ODD)
    for group in range(6):
        base = prose(100 + group, 90)
        rows += [(1000 * (group + 1) + k, edited(base, rng, rng.randint(0, 4))) for k in range(4 + 12 * group)]
    passage = prose(7, 25)
    rows += [(9000 + k, f"{prose(500 + k, rng.randint(1, 60))} {passage}") for k in range(40)]
    got = jaccard.near_duplicates(documents(spark, rows), region_shingles=region_shingles).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got if r.doc_id is not None} == brute_force(rows)
    assert [r.component_id for r in got if r.doc_id is None] == [None]


def test_a_long_chain_of_versions_is_one_group(spark, monkeypatch):
    """Every version is linked with the one before and the one after it only, and few are compared at a time."""
    monkeypatch.setattr(jaccard, "REGION_PIVOTS", 2)
    chain = [(k, 20, bytearray(np.arange(2 * k, 2 * k + 20, dtype=np.uint64).tobytes())) for k in range(10)]
    sets = spark.createDataFrame(chain, "set_id long, n long, shingles binary")
    members = sets.selectExpr("0L as region", "set_id", "n", "true as leads")
    links = jaccard._join_large(members, sets, jaccard.SIMILARITY, 100).collect()
    assert {(min(r), max(r)) for r in links} <= {(k, k + 1) for k in range(9)}
    group = {0}
    for _ in chain:
        group |= {x for r in links if group & set(r) for x in r}
    assert group == set(range(10))


@pytest.mark.parametrize("template, turns", [(160, 0), (180, 3)])
def test_pages_of_one_template(spark, monkeypatch, template, turns):
    """Pages that have four fifths in common meet nowhere; those with nine tenths are one group after few turns."""
    rng, base = random.Random(5), prose(3, template)
    rows = [(k, f"{base} {prose(1000 + k, 200 - template + rng.randint(0, 3))}") for k in range(150)]
    rows += [(200 + k, f"{prose(1000 + k, 40)} {edited(base, rng, 1)}") for k in range(5)]
    found, components = [], jaccard.connected_components
    monkeypatch.setattr(jaccard, "connected_components", lambda links: found.append(1) or components(links))
    got = jaccard.near_duplicates(documents(spark, rows), region_shingles=5000).collect()
    assert {tuple(r) for r in got} == brute_force(rows)
    assert len(found) <= turns + 1


def test_similarity_of_exactly_the_threshold_links(spark):
    words = prose(1, 104).split(" ")
    rows = [(1, " ".join(words[:79])), (2, " ".join(words)), (3, " ".join(words[:78]))]
    assert {tuple(r) for r in jaccard.near_duplicates(documents(spark, rows)).collect()} == brute_force(rows)


def test_long_words_of_a_regular_pattern_differ(spark):
    """Thue-Morse words, made up for the test: swapping their two letters gives another word, another case doesn't."""
    one, other = ("".join(pair[k.bit_count() % 2] for k in range(2048)) for pair in ("ab", "ba"))
    rows = [(1, one), (2, other), (3, one.upper()), (4, f"{one} {other} {one} {one} {one} {one} {one} {one}")]
    got = jaccard.near_duplicates(documents(spark, rows)).collect()
    assert {tuple(r) for r in got} == {(1, 1, 1), (2, 1, 2), (3, 1, 1), (4, 3, 4)}


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, ODD)
    left = jaccard.first_of_each(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [-8, 1, 2, 3, 4, 6]


def test_empty_table(spark):
    assert jaccard.near_duplicates(documents(spark, [])).count() == 0
