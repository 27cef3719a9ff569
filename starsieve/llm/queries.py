"""The text-corpus operators applied to whole tables of a data folder, one function per job.

Vocabulary files are looked up in ``tokenizers``, by default the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.llm import alignment, bigrams, bpe, language, lines, near_duplicates, neighbours, packing, toxicity, versions, whitening
from starsieve.session import table_path


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, "documents"))


def _vocabulary(tokenizers: str | None, name: str) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def document_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited version, and how alike they and its neighbour are."""
    return versions.compare_with_next(_documents(spark, sf_dir))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _documents(spark, sf_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit(docs.where(~held_out))
    return language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def document_tokens(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Byte-level BPE ids of every document, as digests, with the digest of what they decode to."""
    return bpe.encode_documents(_documents(spark, sf_dir), _vocabulary(tokenizers, "byte_bpe_50k.tiktoken"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The expected severity of every document, learned from the labelled ones."""
    docs = _documents(spark, sf_dir)
    model = toxicity.fit(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return toxicity.grade(docs.select("doc_id", "text"), model).drop("text")


def packed_documents(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens packed into sequences of 4096."""
    return packing.pack(_documents(spark, sf_dir), _vocabulary(tokenizers, "word_bpe_49k.json"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the later copies of long passages that repeat across the corpus."""
    return lines.drop_repeats(_documents(spark, sf_dir))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicates(_documents(spark, sf_dir))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    rows = spark.read.parquet(table_path(sf_dir, "embeddings"))
    return neighbours.search(rows.where("vec_id % 50 = 0"), rows)


def aligned_tokens(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return alignment.align_tokens(_documents(spark, sf_dir), _vocabulary(tokenizers, "byte_bpe_50k.json"), _vocabulary(tokenizers, "piece_bpe_32k.model"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding on the four strongest principal components, whitened."""
    return whitening.whiten(spark.read.parquet(table_path(sf_dir, "embeddings")))


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is to a language model that learned from four fifths of them."""
    docs = _documents(spark, sf_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    model = bigrams.fit(docs.where(~held_out))
    return bigrams.score(docs, model).withColumns({"held_out": held_out, "train_tokens": F.lit(model.tokens).cast("long")})
