"""The corpus operators applied to whole tables, each as a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.llm import (
    alignment, exact, jaccard, licenses, mixing, packing, pages, passages, perspectives, quality, vectors,
)

TOKENIZER_FILE, BYTE_LEVEL_FILE, PIECES_FILE = "word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"
GOOD_FROM = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out(key: str = "doc_id") -> Column:
    """Whether a row is kept from training: one in five, by the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def tokenizer_path(file: str = TOKENIZER_FILE) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document's text is, learned from the labels of documents not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, _table(spark, folder, "labels").where(~held_out()))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def dialogue_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation once from each participant's side, turn by turn."""
    return perspectives.rotate_perspectives(_table(spark, folder, "conversations"))


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return passages.remove_repeated_passages(_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mixture of the sources by weight takes."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    return mixing.repetition_plan(docs, carry=["doc_id"]).select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays, with every text's digest."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    groups = exact.duplicate_groups(docs)
    digests = docs.select("doc_id", F.sha2(exact.one_space("text").cast("binary"), 256).alias("text_sha256"))
    keep = F.coalesce("keep", "doc_id")
    return digests.join(groups, F.col("doc_id") == F.col("key"), "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("copies", F.lit(1)).cast("bigint").alias("group_size"),
        (keep == F.col("doc_id")).alias("kept"), "text_sha256")


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings with nearly the same direction and the same label, in groups."""
    return vectors.near_vectors(_table(spark, folder, "embeddings"))


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return pages.extract_main_text(_table(spark, folder, "pages"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share at least 75 percent of their word shingles, in groups."""
    return jaccard.jaccard_groups(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_path())


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer's tokens match in each document."""
    docs = _table(spark, folder, "documents")
    return alignment.align_tokens(docs, tokenizer_path(BYTE_LEVEL_FILE), tokenizer_path(PIECES_FILE))
