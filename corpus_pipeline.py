"""Prepare a text corpus for training, from raw documents to packed sequences.

Each stage takes (spark, docs, folder of the tables) and works on all that its predecessor kept. All
but the last return the columns of documents. Rows with nulls in any column, repeated rows and empty
tables pass through; a document whose text is null or has no letter is rejected by the first stage. Each result is written as Parquet and read again, so a
lost executor costs no more than a part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.llm import language, lines, near_duplicates, packing, toxicity
from starsieve.session import fresh_dir, table_path


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like one of the corpus's languages."""
    return language.identify(docs, language.fit(docs)).where("accepted").select(docs.columns)


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't toxic, by what the labelled ones teach."""
    model = toxicity.fit(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return toxicity.grade(docs, model).where("not toxic_pred").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents less the later copies of long passages; those of which nothing is left go."""
    cut = lines.drop_repeats(docs).where("deleted_words = 0 or text rlike '\\\\S'")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates with a similarity of 0.8 or more.

    Rows are told apart by a stored number, so that those without a doc_id or with the same one count, too.
    """
    row = next(name for k in range(len(docs.columns) + 1) if (name := f"row_{k}") not in map(str.lower, docs.columns))
    path = fresh_dir(spark, "numbered")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    groups = near_duplicates.near_duplicates(numbered, key=row, percent=80)
    return numbered.join(groups.where("kept").select(F.col("doc_id").alias(row)), row, "left_semi").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of training sequences of 4096 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", known_languages),
    ("toxicity", without_toxic),
    ("repeated passages", without_repeated_passages),
    ("near duplicates", one_of_each_group),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for k, (_, stage) in enumerate(STAGES):
        path = fresh_dir(spark, f"corpus-{k}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
