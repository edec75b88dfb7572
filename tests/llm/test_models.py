import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from salesmetrics.llm import language, quality, queries

from tests.conftest import data_dir
from tests.llm.corpus import ODD, documents


def test_language_accuracy_on_held_out_documents(spark):
    found = queries.predicted_languages(spark, data_dir("sf0.01"))
    truth = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").select("doc_id", "lang")
    rate = found.where("held_out").join(truth, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")))
    assert rate.first()[0] > 0.97


def test_language_of_odd_texts(spark):
    model = language.fit(spark.createDataFrame([("the cat and the dog", "en"), ("le chat et le chien", "fr"), ("12", "xx"),
                                                (None, "fr"), ("nichts", None)], "text string, lang string"))
    assert model[0] == ["en", "fr"]
    rows = language.predict(documents(spark, ODD + [(50, "1 2 3 !"), (51, "THE DOG")]), model).collect()
    assert len(rows) == len(ODD) + 2 and all(0 <= r.score <= 1 for r in rows)
    found = {r.doc_id: r.lang_pred for r in rows}
    assert [found[k] for k in (1, 2, 3, 50, 51)] == ["und"] * 4 + ["en"]
    kept = language.identified(documents(spark, ODD), model)
    assert kept.columns == documents(spark, []).columns
    # 6 and 7 are long texts of random letters.
    assert {r.doc_id for r in kept.collect()} == {None, 4, 5, -8}


def test_only_texts_in_learned_or_wanted_languages_stay(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    model = language.fit(docs.where("lang <> 'de'"))
    kept = language.identified(docs, model)
    rate = {r.lang: r.rate for r in docs.join(kept.select("doc_id", F.lit(1).alias("kept")), "doc_id", "left").groupBy("lang").agg(
        (F.count("kept") / F.count(F.lit(1))).alias("rate")).collect()}
    assert min(rate[lang] for lang in ("en", "es", "fr")) == 1
    # In letters that no learned text has, a hundred characters are enough to tell.
    other = " ".join(["Все люди рождаются свободными и равными в своем достоинстве и правах"] * 2)
    left = language.identified(documents(spark, [(1, other), (2, other[:40])]), model)
    assert [r.doc_id for r in left.collect()] == [2]
    french = language.identified(docs, model, languages=["fr"])
    assert french.where("lang = 'fr'").count() > 0.97 * docs.where("lang = 'fr'").count()
    assert french.where("lang in ('en', 'es')").count() < 0.03 * docs.count()


def test_no_language_to_learn(spark):
    none = language.fit(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in language.predict(documents(spark, ODD), none).collect()} == {"und"}


def test_text_runs_do_not_depend_on_neighbours():
    texts = ["ab, cd", None, "", "é 中", "--x"]
    together = list(language._runs(pa.array(texts)))
    for text, runs in zip(texts, together):
        assert np.array_equal(next(language._runs(pa.array([text], pa.string()))), runs)


def test_quality_accuracy_on_held_out_documents(spark):
    found = queries.quality_scores(spark, data_dir("sf0.1")).where("held_out")
    truth = spark.read.parquet(data_dir("sf0.1") + "/labels.parquet").select("doc_id", "quality")
    for row in found.join(truth, "doc_id").groupBy("quality").agg(
            F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("rate")).collect():
        assert row.rate > 0.95


def test_quality_of_odd_texts_and_labels(spark):
    rng = random.Random(1)
    good = [(" ".join(rng.choices(["tree", "house", "river", "walks", "over"], k=40)) + ".", 1) for _ in range(30)]
    bad = [("BUY!! " * rng.randint(5, 50), 0) for _ in range(30)]
    rows = spark.createDataFrame(good + bad + [(None, 1), ("x", None), ("y", 7)], "text string, quality int")
    rows = quality.measure(rows.withColumn("doc_id", F.monotonically_increasing_id())).join(
        rows.withColumn("doc_id", F.monotonically_increasing_id()), "doc_id").select("measures", "quality")
    measured = quality.measure(documents(spark, ODD + [(60, good[0][0]), (61, bad[0][0])]))
    scores = quality.score(measured, quality.fit(rows)).collect()
    assert len(scores) == len(ODD) + 2 and all(0 <= r.score <= 1 for r in scores)
    found = {r.doc_id: r.score for r in scores}
    assert found[60] > 0.9 > 0.1 > found[61]
    for labels in (rows.where("quality = 1"), rows.limit(0)):
        assert {r.score for r in quality.score(measured, quality.fit(labels)).collect()} == {0.5}
