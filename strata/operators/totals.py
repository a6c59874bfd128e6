"""Running totals over a global order, without moving all rows into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.config import checkpoint_dir, target_partitions

_PART = "_total_part"


def totals_before(df: DataFrame, value: str, measures: list[str]) -> tuple[DataFrame, dict[str, int]]:
    """Add ``<measure>_before``: the sum of each measure over all lower values.

    ``df`` holds one row per distinct ``value`` (NULL lowest) with whole-number
    measures that are never NULL.  Rows are range-partitioned on the value and
    checkpointed, since range bounds are sampled; the driver then sees one sum
    per range, and a window runs within each range only.  Also returns the sum
    of each measure over all rows.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    ranged = (
        df.repartitionByRange(target_partitions(spark), F.col(value).asc_nulls_first())
        .withColumn(_PART, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sums = ranged.groupBy(_PART).agg(*[F.sum(m).alias(m) for m in measures]).orderBy(_PART).collect()
    totals, starts = dict.fromkeys(measures, 0), []
    for row in sums:
        starts.append((row[_PART], *totals.values()))
        totals = {m: totals[m] + row[m] for m in measures}
    names = [f"_start_{m}" for m in measures]
    schema = f"{_PART} int, " + ", ".join(f"{n} bigint" for n in names)
    earlier = Window.partitionBy(_PART).orderBy(F.col(value).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.select("*", *[F.coalesce(F.sum(m).over(earlier), F.lit(0)).alias(f"_within_{m}") for m in measures])
    joined = within.join(F.broadcast(spark.createDataFrame(starts, schema)), _PART)  # one row per range
    return joined.select(
        *df.columns, *[(F.col(f"_start_{m}") + F.col(f"_within_{m}")).alias(f"{m}_before") for m in measures]
    ), totals
