"""The corpus operators applied to whole tables in a folder of Parquet files.

Every function takes ``(spark, data_dir)`` and returns one row per document,
vector or page (or piece of one), with digests in place of long contents.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmetrics.llm import (clusters, codebooks, jaccard, language, lines, mixing, near_vectors, neighbours, packing,
                              passages, pieces, quality, warc)
from salesmetrics.session import materialize, new_output_dir
from salesmetrics.sources.tables import read_table

# Every fifth document by a hash of its id is kept out of training, to measure models on.
FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fold that no model learns from; a null id doesn't."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def word_bpe(folder: str | None = None) -> str:
    """Path of the word-level BPE file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def piece_bpe(folder: str | None = None) -> str:
    """Path of the SentencePiece model, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    packed = packing.pack(read_table(spark, data_dir, "documents"), word_bpe())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "sequence_tokens")


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts of every document and a digest of the text left without repeated lines."""
    kept = lines.drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written as WARC archives, normalised with an offset index beside them, and read back."""
    folder = new_output_dir(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), f"{folder}/streams")
    warc.normalise(spark, f"{folder}/streams", f"{folder}/members")
    warc.index_archives(spark, f"{folder}/members").write.parquet(f"{folder}/index")
    records = warc.read_records(spark, f"{folder}/members")
    page = lambda urn: F.regexp_extract(urn, "<urn:page:(.*)>", 1).try_cast("long")
    return records.select(page(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page(F.col("refers_to")).alias("refers_to"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mixture of sources takes."""
    return mixing.mix(read_table(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit(docs.where(~held_out(F.col("doc_id"))))
    return language.predict(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                                                "lang_pred", "score")


def quality_scores(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """The quality of every document, learned from the labelled documents that aren't held out."""
    measured = materialize(quality.measure(read_table(spark, data_dir, "documents")))
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    model = quality.fit(measured.join(labels.select("doc_id", "quality"), "doc_id"))
    return quality.score(measured, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The nearest rows by inner product of every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.search(vectors, vectors.where("vec_id % 20 = 0"), k)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.9 or more."""
    return near_vectors.near_duplicates(read_table(spark, data_dir, "embeddings"), 0.9)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles or more."""
    return jaccard.near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that several documents hold."""
    return passages.repeated_passages(read_table(spark, data_dir, "documents"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The codebook entries of every embedding, with the error they leave in all and per label."""
    coded = codebooks.compress(read_table(spark, data_dir, "embeddings"))
    return coded.select("vec_id", "code", "error", "label_error", "codebooks_sha256")


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding of 64 components, with digests of the centroids."""
    return clusters.cluster(read_table(spark, data_dir, "embeddings"))


def encoded_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    model = piece_bpe()
    decoded = pieces.decode(pieces.encode(read_table(spark, data_dir, "documents"), model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
