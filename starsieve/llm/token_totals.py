"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A change inserts a document's count, deletes it, or revises it. Each batch of changes is reduced to
one signed row per group and stored in a folder named after the batch. Committing a batch again
replaces its folder, so that a repeated or retried commit counts once. Totals are the sums over all
batches, in any order.

Null sources, languages and counts are allowed: null keys form a group, and a null count is zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.llm.batches import pieces
from starsieve.llm.packing import ITEM, WordTokens
from starsieve.session import ship_package

KEYS = ["source", "lang", "tokenizer"]


def count_tokens(docs: DataFrame, vocabulary: str, tokenizer: str) -> DataFrame:
    """(doc_id, source, lang, tokenizer, tokens) of docs (doc_id, text, source, lang); a null text has no tokens."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokens(vocabulary)
        for batch in pieces(batches, "text"):
            tokens = pa.array([len(words.encode(t or "")) // ITEM for t in batch.column("text").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in ("doc_id", "source", "lang")} | {"tokenizer": pa.array([tokenizer] * len(tokens), pa.string()), "tokens": tokens})

    return docs.select("doc_id", "text", "source", "lang").mapInArrow(count, "doc_id long, source string, lang string, tokenizer string, tokens long")


def commit(changes: DataFrame, table: str, batch: int) -> None:
    """Store a batch of changes (kind, source, lang, tokenizer, tokens, old_tokens).

    kind is insert, delete or revise; the last replaces old_tokens by tokens. Other kinds fail.
    """
    known = F.when(F.col("kind").isin("insert", "delete", "revise"), F.col("kind")).otherwise(F.raise_error(F.concat(F.lit("unknown kind of change: "), F.coalesce("kind", F.lit("null")))))
    tokens, old = F.coalesce("tokens", F.lit(0)), F.coalesce("old_tokens", F.lit(0))
    signed = changes.withColumn("kind", known).select(
        *KEYS,
        F.when(F.col("kind") == "insert", 1).when(F.col("kind") == "delete", -1).otherwise(0).alias("documents"),
        F.when(F.col("kind") == "insert", tokens).when(F.col("kind") == "delete", -tokens).otherwise(tokens - old).alias("tokens"),
    )
    signed.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).coalesce(1).write.mode("overwrite").parquet(f"{table}/batch={int(batch)}")


def totals(spark: SparkSession, table: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer version; groups without documents are left out."""
    return spark.read.parquet(table).groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0 or tokens <> 0")
