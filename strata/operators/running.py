"""Running values over time within a key, also where one key holds most of the rows.

``max_before`` gives every row the greatest value among the earlier rows of its key.
Many questions about sequences come down to it: the latest view before a purchase, the
event before an event, how far a user came in a series of steps.

While every key holds a bounded number of rows, a window by key answers it.  A larger key
would fill one window task, so then all rows are sorted into ranges by key and time, each
range is scanned by itself, and what a key reached in earlier ranges is carried across the
border.  A range continues at most one key, so there are fewer carried values than ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.config import checkpointed, target_partitions
from strata.operators.history import MAX_GROUP_ROWS, largest_group

_RANGE = "_running_range"
_VALUE = "_running_value"
_LOCAL = "_running_local"


def _earlier(keys: Sequence[str], time: str) -> Column:
    """The greatest value of the rows with a smaller time, as a window by ``keys``."""
    names = ", ".join(f"`{k}`" for k in keys)
    return F.expr(
        f"max({_VALUE}) over (partition by {names} order by `{time}` "
        "range between unbounded preceding and interval '0.000001' second preceding)"
    )


def fits_window(df: DataFrame, keys: Sequence[str], max_group_rows: int | None = None) -> bool:
    """True when no key holds more rows than a window task may."""
    return largest_group(df, keys) <= (MAX_GROUP_ROWS if max_group_rows is None else max_group_rows)


def max_before(df: DataFrame, keys: Sequence[str], time: str, value: Column, out: str, by_key: bool | None = None) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same ``keys`` with an earlier ``time``.

    ``time`` is a timestamp.  Rows of the same time don't see each other, missing values
    count for nothing, and without any earlier value ``out`` is NULL.  Keys and times must
    not be missing.  ``by_key`` tells whether every key fits one window task; without it,
    the largest key is measured first.
    """
    df = df.withColumn(_VALUE, value)
    if fits_window(df, keys) if by_key is None else by_key:
        return df.withColumn(out, _earlier(keys, time)).drop(_VALUE)
    # Equal times of a key are never cut apart.  The checkpoint fixes where the ranges were cut.
    spread = df.repartitionByRange(target_partitions(df.sparkSession), *keys, time)
    ranged = checkpointed(spread).withColumn(_RANGE, F.spark_partition_id())
    key = F.struct(*keys)
    first = ranged.groupBy(_RANGE).agg(F.min(key).alias("_key")).select("_key").distinct()
    # At most two rows per range: what a continued key reached in each of its ranges.
    reached = ranged.join(F.broadcast(first), key == F.col("_key"), "left_semi").groupBy(key.alias("_key"), F.col(_RANGE).alias("_in")).agg(
        F.max(_VALUE).alias("_top")
    )
    before = Window.partitionBy("_key").orderBy("_in").rowsBetween(Window.unboundedPreceding, -1)
    carried = reached.withColumn("_carried", F.max("_top").over(before)).drop("_top")
    scanned = ranged.withColumn(_LOCAL, _earlier([_RANGE, *keys], time))
    joined = scanned.join(F.broadcast(carried), (key == F.col("_key")) & (F.col(_RANGE) == F.col("_in")), "left")
    names = [c for c in df.columns if c != _VALUE]
    return joined.select(*names, F.greatest(_LOCAL, "_carried").alias(out))


def latest_before(left: DataFrame, right: DataFrame, keys: Sequence[str], time: str, by_key: bool | None = None) -> DataFrame:
    """As-of join: each row of ``left`` with the latest earlier row of ``right`` of the same ``keys``.

    Both sides have ``keys`` and ``time``; the further columns of ``right``, whose names
    ``left`` must not have, are added.  Of several rows at that time, the greatest by these
    columns counts.  Every left row stays once, with NULLs where nothing came earlier or its key or
    time is missing.  Both sides are sorted together once, so no pairs are formed.
    """
    added = [c for c in right.columns if c not in keys and c != time]
    known = F.lit(True)
    for name in [*keys, time]:
        known = known & F.col(name).isNotNull()
    seen = right.where(known).select(*keys, time, F.struct(time, *added).alias("_seen"))
    both = left.where(known).withColumn("_asks", F.lit(True)).unionByName(seen, allowMissingColumns=True)
    found = max_before(both, keys, time, F.col("_seen"), "_last", by_key).where("_asks")
    matched = found.select(*left.columns, *[F.col("_last")[c].alias(c) for c in added])
    return matched.unionByName(left.where(~known), allowMissingColumns=True)
