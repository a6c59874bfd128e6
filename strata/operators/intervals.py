"""Pairs of overlapping date ranges within a key, without comparing all ranges of the key.

Two ranges overlap when the later one starts inside the other.  So each range is looked
up by its first day only, among days cut into blocks of 1, 2, 4, ... units: a range covers
at most two blocks of each length, and a day lies in one block of each length.  Both
sides meet on key and block, so a key with very many ranges spreads over its blocks, and
every pair meets in exactly one block.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _covering_blocks(first: Column, after: Column, levels: int) -> Column:
    """The largest blocks that together cover the units from ``first`` to before ``after``."""
    def at(level: Column) -> Column:
        start = F.call_function("shiftright", first + F.call_function("shiftleft", F.lit(1), level) - 1, level)
        end = F.call_function("shiftright", after, level)
        odd = [(start % 2 != 0, start), (end % 2 != 0, end - 1)]
        blocks = [F.when((start < end) & is_odd, F.struct(level.alias("level"), block.alias("block"))) for is_odd, block in odd]
        return F.array(*blocks)

    return F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(levels - 1)), at)))


def overlapping_pairs(df: DataFrame, key: str, row_id: str, start: str, end: str, unit_days: int = 16) -> DataFrame:
    """Every pair of rows of one ``key`` whose date ranges share a day, once.

    Ranges include both ends; a missing ``end`` means forever.  Rows without a key or a
    start, and those that end before they start, overlap nothing.  ``row_id`` is unique.
    Returns ``key``, ``id_a`` and ``id_b`` (the smaller id first), and ``overlap_from`` and
    ``overlap_to``, the first and last shared day.  ``unit_days`` is the shortest block:
    shorter ones cut long groups finer but copy each range more often.
    """
    ranges = df.where(F.col(key).isNotNull() & F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(end) >= F.col(start)))).select(
        F.col(key).alias("key"), F.col(row_id).alias("id"), F.col(start).alias("first"), F.col(end).alias("last")
    )
    span = ranges.agg(F.min("first").alias("low"), F.max("first").alias("high")).first()
    low, high = (span[c] or dt.date(1970, 1, 1) for c in ("low", "high"))
    levels = ((high - low).days // unit_days + 1).bit_length() + 1

    def unit_of(day: Column) -> Column:
        return F.floor(F.date_diff(day, F.lit(low)) / unit_days).cast("int")

    # No range starts after the last start, so longer ranges needn't be cut beyond it.
    covered = _covering_blocks(unit_of(F.col("first")), unit_of(F.least("last", F.lit(high))) + 1, levels)
    spans = ranges.select("key", F.col("id").alias("id_1"), F.col("first").alias("first_1"), F.col("last").alias("last_1"), F.inline(covered))
    lookups = F.transform(F.sequence(F.lit(0), F.lit(levels - 1)), lambda k: F.struct(
        k.alias("level"), F.call_function("shiftright", unit_of(F.col("first")), k).alias("block")
    ))
    starts = ranges.select("key", F.col("id").alias("id_2"), F.col("first").alias("first_2"), F.col("last").alias("last_2"), F.inline(lookups))
    met = spans.join(starts, ["key", "level", "block"]).where(
        (F.struct("first_1", "id_1") < F.struct("first_2", "id_2")) & (F.col("last_1").isNull() | (F.col("first_2") <= F.col("last_1")))
    )
    return met.select(
        F.col("key").alias(key), F.least("id_1", "id_2").alias("id_a"), F.greatest("id_1", "id_2").alias("id_b"),
        F.col("first_2").alias("overlap_from"), F.least("last_1", "last_2").alias("overlap_to"),
    )
