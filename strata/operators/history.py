"""Type-2 version history: validity end dates rebuilt from the next version's start.

Versions of a key are ordered by start date (NULL first), then by a tiebreak.
A version ends the day before the next version of the same key starts; the
last version has no end (it is current).

When every key holds a bounded number of versions, a window partitioned by
the key finds the next version.  A key holding a third of all rows would put
that whole group into one window task, so above ``max_group_rows`` the next
version is found without grouping: every row gets its position in the global
order (key, start, tiebreak) from the range-partitioned ``with_surrogate_key``,
and each row is joined to the row at the following position, an equi join on
a unique number that spreads evenly over all tasks.  Both ways give the same
dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.joins import lookup_join
from strata.operators.keys import with_surrogate_key

# Largest key group a single window task is allowed to hold.
MAX_GROUP_ROWS = 1_000_000

_POS = "_version_pos"


def next_start_end_date(
    keys: Sequence[str], start: str, tiebreak: Sequence[str] = ()
) -> Column:
    """End date of a version as a window expression (for bounded key groups)."""
    order = [F.col(start).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in tiebreak]
    w = Window.partitionBy(*keys).orderBy(*order)
    return F.date_sub(F.lead(F.col(start)).over(w), 1)


def largest_group(df: DataFrame, keys: Sequence[str]) -> int:
    """Rows in the largest key group (aggregated map-side, so skew-proof)."""
    row = df.groupBy(*keys).count().agg(F.max("count").alias("m")).first()
    return int(row["m"] or 0)


def _end_dates_by_position(
    df: DataFrame, keys: Sequence[str], start: str, out: str, tiebreak: Sequence[str]
) -> DataFrame:
    order = (
        [F.col(k).asc_nulls_first() for k in keys]
        + [F.col(start).asc_nulls_first()]
        + [F.col(c).asc_nulls_first() for c in tiebreak]
    )
    numbered = with_surrogate_key(df, order, _POS)
    successor = numbered.select(
        (F.col(_POS) - 1).alias("_prev_pos"),
        *[F.col(k).alias(f"_next_key{i}") for i, k in enumerate(keys)],
        F.col(start).alias("_next_start"),
    )
    joined = lookup_join(numbered, successor, [F.col(_POS)], [F.col("_prev_pos")])
    same_key = F.lit(True)
    for i, k in enumerate(keys):
        same_key = same_key & F.col(k).eqNullSafe(F.col(f"_next_key{i}"))
    end = F.when(same_key, F.date_sub(F.col("_next_start"), 1))
    return joined.select(*df.columns, end.alias(out))


def version_end_dates(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    out: str,
    tiebreak: Sequence[str] = (),
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add ``out``, the rebuilt end date of each version.

    Uses a keyed window while the largest key group holds at most
    ``max_group_rows`` rows, and the global-position join otherwise.
    """
    if largest_group(df, keys) <= max_group_rows:
        return df.withColumn(out, next_start_end_date(keys, start, tiebreak))
    return _end_dates_by_position(df, keys, start, out, tiebreak)


def previous_version_values(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    value: str,
    out: str,
    tiebreak: Sequence[str] = (),
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add ``out``: ``value`` of the previous version of the same key (NULL for the first).

    Same order and the same hot-group handling as ``version_end_dates``: a keyed
    window while groups are bounded, else a join on global position - 1.
    """
    order = [F.col(start).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in tiebreak]
    if largest_group(df, keys) <= max_group_rows:
        w = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumn(out, F.lag(F.col(value)).over(w))
    numbered = with_surrogate_key(df, [F.col(k).asc_nulls_first() for k in keys] + order, _POS)
    predecessor = numbered.select(
        (F.col(_POS) + 1).alias("_next_pos"),
        *[F.col(k).alias(f"_prev_key{i}") for i, k in enumerate(keys)],
        F.col(value).alias("_prev_value"),
    )
    joined = lookup_join(numbered, predecessor, [F.col(_POS)], [F.col("_next_pos")])
    same_key = F.lit(True)
    for i, k in enumerate(keys):
        same_key = same_key & F.col(k).eqNullSafe(F.col(f"_prev_key{i}"))
    return joined.select(*df.columns, F.when(same_key, F.col("_prev_value")).alias(out))


def current_versions(df: DataFrame, end_col: str) -> DataFrame:
    """Keep open-ended versions: those whose end date is NULL."""
    return df.where(F.col(end_col).isNull())
