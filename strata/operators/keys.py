"""Gap-free 64-bit surrogate keys over a total order, without a single-task sort.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead:

1. Range-partition the rows on the requested order, extended to a total order by
   every column and a row id, so that even a hot key spreads over several
   ranges, and sort within each range.
2. Checkpoint that frame to the shared checkpoint folder.  Range bounds are
   sampled, so two evaluations could cut the ranges differently; the reliable
   checkpoint fixes one cut and also cuts the lineage, so a lost executor
   re-reads the checkpoint instead of re-sorting.
3. Count rows per range: one number per range, so the counts (bounded by the
   range count, not by the data) are fetched and turned into running offsets.
4. Number each row as the offset of its range + its position in the range + 1,
   with the offsets as a constant array: one projection, no join, no exchange.

Positions come from ``monotonically_increasing_id()``, whose documented layout
puts the partition index in the upper 31 bits and the record number within the
partition in the lower 33 bits.  After the checkpoint, partitions and their
row order are fixed, so the lower bits are the row's position in its range.
No shuffle of data rows follows the range partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.config import checkpoint_dir, target_partitions

_ROW_ID = "_sk_row_id"
_PART = "_sk_part"
_COUNT = "_sk_count"
_OFFSET = "_sk_offset"
_LOW_BITS = 33


def with_surrogate_key(
    df: DataFrame,
    order_by: Sequence[Column],
    key_name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``key_name``: each row's position 1..n in ``order_by`` as a ``long``.

    Rows that tie on ``order_by`` are ordered by their remaining columns, so keys
    are the same on every run over the same input.  The key column comes first.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or target_partitions(spark)
    columns = df.columns
    total_order = (
        list(order_by)
        + [F.col(c).asc_nulls_first() for c in columns]
        + [F.col(_ROW_ID).asc()]
    )
    ranged = (
        df.withColumn(_ROW_ID, F.monotonically_increasing_id())
        .repartitionByRange(n, *total_order)
        .sortWithinPartitions(*total_order)
        .checkpoint(eager=True)
    )
    per_range = (
        ranged.groupBy(F.spark_partition_id().alias(_PART))
        .agg(F.count(F.lit(1)).alias(_COUNT))
        .collect()
    )
    counts = {r[_PART]: r[_COUNT] for r in per_range}
    offsets, running = [], 0
    for part in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(part, 0)
    offset = F.element_at(
        F.array(*[F.lit(o).cast("long") for o in offsets] or [F.lit(0).cast("long")]),
        F.spark_partition_id() + 1,
    )
    position = F.monotonically_increasing_id() - F.shiftleft(
        F.spark_partition_id().cast("long"), _LOW_BITS
    )
    keyed = ranged.select(*columns, (offset + position + F.lit(1)).alias(_OFFSET))
    return keyed.select(F.col(_OFFSET).cast("long").alias(key_name), *columns)
