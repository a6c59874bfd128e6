"""The corpus operators applied to whole tables of a folder, with production parameters.

Every function takes the session and a folder that holds ``documents.parquet`` and
its companions, and returns one row per document, page or conversation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import scratch_path
from strata.llm.decontamination import find_benchmark_leaks
from strata.llm.html_extraction import extract_main_text
from strata.llm.language_id import identify_languages
from strata.llm.near_duplicates import group_near_duplicates
from strata.llm.quality_rules import judge_documents
from strata.llm.sharding import assign_shards
from strata.llm.source_mixing import mix_sources
from strata.llm.token_store import read_tokens, write_tokens
from strata.llm.toxicity import score_documents
from strata.llm.url_trust import UrlRule, judge_urls

SHARDS = 24
#: The domain rules in force; the longest one that fits a URL decides.
URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table of the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule ledger of all documents and whether each is kept."""
    return judge_documents(table(spark, folder, "documents"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(table(spark, folder, "pages"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by pairs of words."""
    return group_near_duplicates(table(spark, folder, "documents"), length=2)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold a benchmark question, with the question."""
    return find_benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and why."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labelled ones."""
    return score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    return mix_sources(table(spark, folder, "documents"))


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens stand in the shard files, read from these files."""
    path = scratch_path(spark, "tokens")
    write_tokens(table(spark, folder, "documents"), path)
    return read_tokens(spark, path)


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document."""
    return assign_shards(table(spark, folder, "documents"), SHARDS)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from part of them."""
    return identify_languages(table(spark, folder, "documents"))
