"""Ready-to-run corpus jobs. Each takes `(spark, folder)` and covers the folder's whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import (decontamination, language, line_chunks, mixing, near_duplicates, neighbours, pseudonyms, quality,
                            token_files, url_filters)
from changeflow.llm.url_filters import Rule
from changeflow.streaming.jobs import new_work_dir

#: Share of training tokens per level of the domain, language and source tree; unlisted values weigh 1.
MIX_WEIGHTS = {"domain": {"long": 0.6, "short": 0.4}, "lang": {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}}
#: Words from which a text belongs to the long-form domain.
LONG_TEXT = 300
END_ID = 0
#: Sites that editors have allowed or blocked, with all their subdomains.
SITE_RULES = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
              Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer_json() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def token_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into token files and read their positions and checksums back."""
    return tokenise(spark, _table(spark, folder, "documents"))


def tokenise(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Write `documents` as token files under the checkpoint folder; one row per document read back from them."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(documents, _tokenizer_json(), path, end_id=END_ID)
    return token_files.token_checksums(token_files.read_token_files(spark, path))


def mix_tree() -> dict[str, Column]:
    """Domain (long or short texts), language and source of a document."""
    return {"domain": F.when(mixing.count_tokens(F.col("text")) >= LONG_TEXT, "long").otherwise("short"),
            "lang": F.col("lang"), "source": F.col("source")}


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed to the target weights, each at most twice."""
    return mixing.mix_sources(_table(spark, folder, "documents"), mix_tree(), MIX_WEIGHTS)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by models learnt from the documents outside the held-out fold."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    models = language.fit_languages(documents.filter(~held_out))
    return (language.predict_languages(documents, models)
            .select("doc_id", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)).alias("held_out"),
                    "lang_pred", "score", "entropy", "rejected"))


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, also with swapped numbers, names or units."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest embeddings of every embedding whose id is divisible by 100."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by trees learnt from the labels outside the held-out fold."""
    documents = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = quality.fit_quality(documents, _table(spark, folder, "labels").filter(~held_out))
    return quality.score_quality(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with passages cut that stand in an earlier document."""
    return line_chunks.remove_repeated_passages(_table(spark, folder, "documents"))


def pseudonymised_documents(spark: SparkSession, folder: str, key: str = "documents-2026") -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced under `key`; keep a real key secret."""
    return pseudonyms.pseudonymise(_table(spark, folder, "documents"), key)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl every page: by the editors' rules, else by trees that learnt from the pages under those rules."""
    pages = _table(spark, folder, "pages")
    model = url_filters.fit_url_filter(url_filters.labelled_by_rules(pages, SITE_RULES))
    return url_filters.filter_urls(pages, SITE_RULES, model)
