"""From raw documents to training tokens: five stages, each stored before the next one starts.

`STAGES` lists (name, function) in order. A function takes (spark, docs, folder) and
returns a DataFrame; all but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeflow.llm import decontamination, language, mixing, near_duplicates, queries
from changeflow.llm.tables import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Learn the languages labelled in `docs` and drop texts without letters or unlike any of them."""
    return language.keep_recognised(docs, language.fit_languages(docs))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return near_duplicates.keep_one_per_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the folder's benchmark table."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and cut the sources to the target weights; a repeated document is a repeated row."""
    return mixing.mix_sources(docs, queries.mix_tree(), queries.MIX_WEIGHTS).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the mixed documents into token files; one row per document read back from them."""
    return queries.tokenise(spark, docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the last one's rows."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
