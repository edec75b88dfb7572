"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of ``(spark, docs, data_dir)`` and returns the
documents it leaves; the last returns the places of their tokens.  Results
are written as Parquet between stages, so a stopped run can go on from what its
last finished stage wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmetrics.llm import jaccard, language, lines, mixing, packing, queries
from salesmetrics.session import new_output_dir, path_exists
from salesmetrics.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; those in others, or without letters, go."""
    return language.identified(docs, language.fit(docs))


def repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document holds."""
    return lines.without_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return jaccard.first_of_each(docs)


def source_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target shares."""
    return mixing.mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where every piece of a document lies in the training sequences, with its token ids."""
    return packing.pack(docs, queries.word_bpe())


STAGES = [
    ("language", known_languages),
    ("lines", repeated_lines),
    ("near duplicates", near_duplicates),
    ("mixture", source_mixture),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """All stages applied to the documents of ``data_dir``, each written to ``folder``.

    Given the folder of a run that stopped, goes on after its last finished stage.
    """
    docs, folder = read_table(spark, data_dir, "documents"), folder or new_output_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        written = f"{folder}/stage-{number}"
        if not path_exists(spark, f"{written}/_SUCCESS"):
            stage(spark, docs, data_dir).write.mode("overwrite").parquet(written)
        docs = spark.read.parquet(written)
    return docs
