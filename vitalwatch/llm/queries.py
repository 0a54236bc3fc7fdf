"""Each corpus operator applied to a folder of stored tables: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwatch.llm import decontamination, main_text, near_duplicates, neighbours, pieces, quality, repeated_passages, secrets, toxicity, url_filter, whitening
from vitalwatch.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"


def piece_model(folder: str | None = None) -> bytes:
    """The piece model file of ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        return file.read()


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    encoded = pieces.encode_texts(read_table(spark, folder, "documents"), piece_model())
    return encoded.select("doc_id", "n_tokens", "token_ids", "decoded")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of the secrets in every document."""
    return secrets.span_digest(read_table(spark, folder, "documents"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, and which one is kept."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), words=2)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and the verdict of rules learned from the quality labels."""
    return quality.judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the window that matches best."""
    return decontamination.benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def repeated_stretches(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of 50 words or more in documents that occur elsewhere too."""
    return repeated_passages.repeated_passages(read_table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of every document; a quarter of the labels, by a checksum of doc_id, is held out."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    model = toxicity.fit_toxicity(docs, read_table(spark, folder, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(read_table(spark, folder, "pages"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, searched over all of them."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors, 20)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 strongest whitened components of every embedding, in steps of 1/64 with an offset of a million."""
    steps = lambda entry: F.floor(64 * entry.cast("double")) + 1_000_000
    return whitening.whitened_vectors(read_table(spark, folder, "embeddings"), 32, entry=steps)
