from salesmetrics.llm import passages

from tests.llm.corpus import ODD, documents, prose


def found(spark, rows):
    return {(r.doc_id, r.first_word, r.n_words) for r in passages.repeated_passages(documents(spark, rows)).collect()}


def test_planted_passages_are_found_to_the_word(spark, monkeypatch):
    monkeypatch.setattr(passages, "TASK_SUFFIXES", 40)  # neighbours often lie in different tasks
    rows, want = [], set()
    for k in range(30):
        length = 44 + k % 12
        passage = prose(1000 + k, length)
        for copy in range(2 + k % 3):
            before = 3 + 11 * copy
            rows.append((10 * k + copy, f"{prose(5000 + 10 * k + copy, before)} {passage.upper()}\n{prose(7000 + 10 * k + copy, 60)}"))
            if length >= 50:
                want.add((10 * k + copy, before, length))
    assert found(spark, rows) == want


def test_every_occurrence_is_found_across_tasks(spark, monkeypatch):
    """A document that repeats a shared passage fills several tasks, its only partner lies in one."""
    monkeypatch.setattr(passages, "TASK_SUFFIXES", 12)
    passage = prose(1, 60)
    rows = [(1, " ".join(f"{prose(100 + k, 40)} {passage}" for k in range(40))), (2, f"{passage} {prose(2, 40)}"),
            (3, " ".join(f"{prose(200 + k, 40)} {prose(3, 60)}" for k in range(40))), (0, f"{prose(4, 40)} {prose(3, 60)}")]
    assert found(spark, rows) == {(doc, 100 * k + 40, 60) for doc in (1, 3) for k in range(40)} | {(2, 0, 60), (0, 40, 60)}


def test_odd_documents(spark):
    got = found(spark, ODD)
    assert got == {(6, 0, 30_000), (7, 0, 30_000)}
    assert found(spark, []) == set()


def test_repetition_inside_a_document_does_not_count(spark):
    assert found(spark, [(1, " ".join([prose(1, 70)] * 3)), (2, prose(2, 200)), (2, prose(2, 200))]) == set()
