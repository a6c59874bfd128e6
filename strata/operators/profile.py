"""Cheap table profiles for sizing joins and spotting duplication at scale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation asked of the HyperLogLog++ sketch; keeps the
# estimate well inside a 5% error bound while the sketch stays a few KB.
DEFAULT_RSD = 0.01


def approx_key_cardinality(
    df: DataFrame, table_name: str, cols: Sequence[str], rsd: float = DEFAULT_RSD
) -> DataFrame:
    """Exact row count and estimated distinct non-NULL values per column, in one pass.

    The sketches merge map-side, so the shuffle carries one small sketch per
    task and column whatever the data size or skew.
    Columns: table_name, column_name, row_count, approx_distinct.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.approx_count_distinct(c, rsd).alias(f"_nd{i}") for i, c in enumerate(cols)]
    stats = df.agg(*aggs)
    cells = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"_nd{i}").alias("nd"))
                for i, c in enumerate(cols)
            ]
        )
    ).alias("cell")
    return stats.select(F.col("_rows"), cells).select(
        F.lit(table_name).alias("table_name"),
        F.col("cell.column_name").alias("column_name"),
        F.col("_rows").cast("long").alias("row_count"),
        F.col("cell.nd").cast("double").alias("approx_distinct"),
    )
