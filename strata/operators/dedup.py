"""Keep the newest whole row per key.

The newest row is picked with an aggregate, ``max(struct(order, other columns))``,
rather than ``row_number()`` over a window.  The aggregate combines map-side, so
a key that holds a third of all rows is collapsed inside each map task before
anything is shuffled, and no task ever holds a whole key group.  Packing the
remaining columns behind the order column makes ties resolve the same way on
every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PACK = "_newest"


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """One row per non-NULL key: the row with the greatest ``order_by``.

    NULL in ``order_by`` ranks below every value.  Rows whose key columns are
    NULL are dropped.  Columns keep their order and types.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order_by]
    packed = F.struct(F.col(order_by).alias(order_by), *[F.col(c) for c in rest])
    not_null: Column = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    newest = df.where(not_null).groupBy(*keys).agg(F.max(packed).alias(_PACK))
    return newest.select(
        *[F.col(c) if c in keys else F.col(f"{_PACK}.{c}").alias(c) for c in df.columns]
    )
