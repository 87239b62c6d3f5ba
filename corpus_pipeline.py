"""Prepare ``documents`` for training a language model, from raw texts to packed sequences.

Every stage takes (spark, docs, data folder) and returns a table, which is written as Parquet and
read again as the next stage's documents. All but the last return the columns of ``documents``.
Documents with a null or empty text go in the first two stages. Documents whose ids are null are never
near duplicates of others. Further columns pass through.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.llm import decontaminate, language, lines, near_duplicates, packing
from patrolstat.sources.tables import read_table
from patrolstat.sources.workspace import work_dir

#: Workers still hold memory of earlier stages when they pack, so they remember fewer words.
CACHED_WORDS = 130_000


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or whose language cannot be told; keep all if none has a ``lang`` to learn from."""
    return language.with_known_language(docs, language.fit(docs))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of lines that occurred before; documents of which nothing is left go."""
    kept = lines.remove_repeated_lines(docs).where("text <> ''")
    if "n_chars" not in docs.columns:
        return kept
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    found = near_duplicates.near_duplicates(docs)
    return docs.join(found.where("component_id < doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark."""
    return decontaminate.without_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place what is left in training sequences."""
    return packing.pack_documents(docs, cached_words=CACHED_WORDS)


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", remove_repeated_lines),
    ("near duplicates", keep_one_near_duplicate),
    ("benchmark decontamination", drop_benchmark_texts),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; tables in between lie below the session's checkpoint folder."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
