import re
import string

from salesmetrics.llm import lines

from tests.llm.corpus import ODD, documents, prose

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force(rows):
    key = lambda line: re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line).translate(LOWER)
    held = {}
    for doc, text in rows:
        for line in (text or "").split("\n") if doc is not None else []:
            held.setdefault(key(line), set()).add(doc)
    out = []
    for doc, text in rows:
        parts = (text or "").split("\n")
        kept = [x for x in parts if doc is None or len(key(x)) < 10 or len(held[key(x)]) < 2 or min(held[key(x)]) == doc]
        out.append((doc, "\n".join(kept), len(parts), len(parts) - len(kept)))
    return out


def test_repeated_lines_stay_in_the_first_document(spark):
    notice = "All rights reserved."
    rows = ODD + [(20 + k, f"{prose(k, 9)}\n  {notice.upper()} \nÉté à Paris\n{notice}\n") for k in range(40)]
    rows += [(90, "ÉTÉ À PARIS"), (91, "été à paris!"), (92, "été à paris!\x0b"), (93, "ünüü ünüü"), (94, "ünüü ünüü")]
    order = lambda found: sorted(found, key=str)
    got = lines.drop_repeated_lines(documents(spark, rows)).collect()
    assert order([(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got]) == order(brute_force(rows))


def test_all_columns_come_back(spark):
    docs = documents(spark, [(1, "a line of some length\nx"), (2, "a line of some length\ny")])
    left = lines.without_repeated_lines(docs)
    assert left.schema.names == docs.schema.names
    assert {(r.doc_id, r.text, r.n_chars, r.copy) for r in left.collect()} == {
        (1, "a line of some length\nx", 23, "x"), (2, "y", 1, "x")}
    assert lines.without_repeated_lines(documents(spark, [])).count() == 0


def test_lines_may_be_allowed_in_several_documents(spark):
    docs = documents(spark, [(k, "a line of some length") for k in (1, 2, 2)] + [(k, "another long line") for k in (3, 4, 5)])
    got = lines.drop_repeated_lines(docs, max_documents=2).groupBy("doc_id").max("n_dropped").collect()
    assert sorted(map(tuple, got)) == [(1, 0), (2, 0), (3, 0), (4, 1), (5, 1)]
