"""Small documents with the odd rows that every operator must handle."""

from pyspark.sql import DataFrame, SparkSession

# Columns beyond those an operator reads, named like its own internal or result columns.
EXTRA = "_id long, _key string, _text string, _toxic int, size long, shard int, score double, component long"
SCHEMA = f"doc_id long, text string, lang string, source string, n_chars int, {EXTRA}"

STORY = "one morning the old ferry left the quiet harbour with seven goats and a nervous clerk on board"


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Documents from (doc_id, text) or (doc_id, text, source)."""
    full = [(r[0], r[1], None, r[2] if len(r) > 2 else "web", None, 1, "x", "y", 1, 5, 3, 0.5, 9) for r in rows]
    return spark.createDataFrame(full, SCHEMA)


ODD_ROWS = [
    (1, STORY), (2, None), (3, ""), (4, " \t\n "), (5, "word"), (6, STORY), (6, STORY),
    (None, "a text without an id"), (7, "long " * 60_000), (8, "émigré naïve ñ 漢字   x", None),
]
