"""All stages of the corpus pipeline in a row."""

import pytest

import corpus_pipeline

from tests.conftest import data_dir
from tests.llm.corpus import ODD, documents


@pytest.fixture
def odd_documents(spark, tmp_path):
    teaching = [(100 + k, text) for k, text in enumerate(["the cat and the dog went home"] * 3 + ["a bird sang in the tree"])]
    documents(spark, ODD + teaching).write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


def test_a_stopped_run_goes_on_after_its_last_finished_stage(spark, odd_documents, tmp_path, monkeypatch):
    whole = sorted(corpus_pipeline.run(spark, odd_documents).collect(), key=str)
    assert {r.doc_id for r in whole} >= {100, 103} and not {r.doc_id for r in whole} & {1, 2, 3, 101, 102}
    calls, stages = [], corpus_pipeline.STAGES

    def counted(name, stage, stop):
        def run(*args):
            calls.append(name)
            if stop:
                raise OSError("made-up failure")
            return stage(*args)
        return name, run

    folder = str(tmp_path / "run")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(n, f, k == 2) for k, (n, f) in enumerate(stages)])
    with pytest.raises(OSError):
        corpus_pipeline.run(spark, odd_documents, folder)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(n, f, False) for n, f in stages])
    assert sorted(corpus_pipeline.run(spark, odd_documents, folder).collect(), key=str) == whole
    names = [name for name, _ in stages]
    assert calls == names[:3] + names[2:]


def test_empty_and_small_tables(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    packed = corpus_pipeline.run(spark, data_dir("odd"))
    assert packed.where("doc_id IS NULL").isEmpty() and packed.count() > 500
