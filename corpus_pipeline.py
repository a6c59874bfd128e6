"""From raw documents to sharded training data, in five stages.

Each stage takes ``(spark, docs, folder)``, works on all documents that the stage
before it kept, and returns their unchanged columns, with a number for each row until
they are mixed; the last one returns where each document goes.  Missing and repeated
ids are no matter: every row is judged by itself.  ``folder`` holds the tables that stages look up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import scratch_path
from strata.llm.decontamination import find_benchmark_leaks
from strata.llm.near_duplicates import group_near_duplicates
from strata.llm.queries import SHARDS, table
from strata.llm.sharding import assign_shards
from strata.llm.source_mixing import mix_sources
from strata.llm.text import saved
from strata.llm.toxicity import TOXIC_FROM, learn_score
from strata.operators.joins import lookup_join


# Tells rows apart where ids are missing or repeated; the first stage adds it and mixing takes it away.
ROW = "_document_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row, written if they had none, so that it stays the same."""
    return docs if ROW in docs.columns else saved(docs.withColumn(ROW, F.monotonically_increasing_id()))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the toxicity classifier rejects."""
    score = learn_score(docs, table(spark, folder, "labels"))
    # Rows are read once here, so their numbers need not be written first.
    numbered = docs if ROW in docs.columns else docs.withColumn(ROW, F.monotonically_increasing_id())
    return numbered.where(score < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group, by runs of five words: the one with the smallest id."""
    docs = _numbered(docs)
    groups = saved(group_near_duplicates(docs, key=ROW, length=5).select(F.col(ROW).alias("_of"), "component_id"))
    named = lookup_join(docs.select("doc_id", ROW), groups, [F.col(ROW)], [F.col("_of")], "inner")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW))
    kept = saved(named.groupBy("component_id").agg(first.alias("first")).select(F.col(f"first.{ROW}").alias("_kept")))
    return lookup_join(docs, kept, [F.col(ROW)], [F.col("_kept")], "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a benchmark question."""
    docs = _numbered(docs)
    leaks = find_benchmark_leaks(docs, table(spark, folder, "benchmark"), key=ROW)
    gone = saved(leaks.select(F.col(ROW).alias("_gone")).distinct())
    return lookup_join(docs, gone, [F.col(ROW)], [F.col("_gone")], "left_anti")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents until each source meets its target; a row appears once per copy taken."""
    docs = _numbered(docs)
    taken = mix_sources(docs, key=ROW, order="doc_id").where("taken > 0")
    copies = taken.select(F.col(ROW).alias("_taken"), F.expr("int(taken / size)").alias("_copies"))
    chosen = lookup_join(docs, copies, [F.col(ROW)], [F.col("_taken")], "inner")
    repeated = chosen.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return repeated.select(*[c for c in docs.columns if c != ROW])


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document a shard and a slot."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written and read again."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
