"""Joins between a large table and lookups, chosen by checked sizes.

A lookup is broadcast only after ``fits_broadcast`` has measured it; the large
side then never moves.  A larger lookup is joined by shuffle on the key and a
salt.  A count over the large side's key columns (combined map-side) finds the
keys holding more than ``hot_key_rows`` rows.  Each of them is spread over as many
salts as its own rows need, and its lookup rows are repeated once per salt; every
other key keeps salt 0.  NULL keys, which can never match, are spread freely.
A chain of lookups counts the keys of all its joins in one pass over the base
table, so that no join repeats the ones before it.  Measuring a lookup reads it once
more, so one that is itself a join or an aggregate is best checkpointed first.  Results equal a plain join's
on every path.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.config import BROADCAST_MAX_BYTES, BROADCAST_MAX_ROWS, checkpoint_dir, checkpointed

# A key holding more rows than this on the large side is spread over salts.
HOT_KEY_ROWS = 1_000_000
# Buckets of hashes in which keys are counted before single ones are.
KEY_BUCKETS = 65_536
# Hot keys that are spread, the largest first; their list is broadcast.
MOST_HOT_KEYS = 100_000
# Session settings that override the two bounds.
BROADCAST_SETTING = "strata.join.broadcastMaxRows"
HOT_KEY_SETTING = "strata.join.hotKeyRows"

_SALT = "_join_salt"
_SALTS = "_join_salts"
_ANTI = ("left_anti", "anti", "leftanti")
_SEMI = ("left_semi", "semi", "leftsemi")


def _limit(df: DataFrame, value: int | None, setting: str, default: int) -> int:
    """An explicit bound, else the session setting, else the library default."""
    if value is not None:
        return value
    configured = df.sparkSession.conf.get(setting, None)
    return int(configured) if configured else default


def fits_broadcast(df: DataFrame, max_rows: int | None = None, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows and about ``max_bytes`` bytes.

    Exact distributed sums: each task sends one partial sum, so the check costs
    one pass over ``df`` and never gathers rows in one place.  The row bound
    defaults to the session setting ``strata.join.broadcastMaxRows``, else
    ``BROADCAST_MAX_ROWS``.
    """
    max_rows = _limit(df, max_rows, BROADCAST_SETTING, BROADCAST_MAX_ROWS)
    lengths = [F.lit(8 * len(df.columns))]
    for field in df.schema:
        value = F.col("`" + field.name.replace("`", "``") + "`")
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            value = value.cast("string")
        elif not isinstance(field.dataType, (T.StringType, T.BinaryType)):
            continue
        lengths.append(F.coalesce(F.octet_length(value), F.lit(0)))
    row_bytes = reduce(lambda x, y: x + y, lengths)
    size = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(row_bytes.cast("long")).alias("bytes")).first()
    return size["rows"] <= max_rows and (size["bytes"] or 0) <= max_bytes


def _output(joined: DataFrame, left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    if how in _ANTI or how in _SEMI:
        return joined.select(*left.columns)
    return joined.select(*left.columns, *right.columns)


def hot_keys(df: DataFrame, keys: Sequence[Sequence[Column]], hot_key_rows: int) -> list[DataFrame]:
    """For each key (a list of expressions over ``df``), its values with more than ``hot_key_rows`` rows.

    One pass counts the rows of all keys per bucket of hashes, so each task sends a short list
    however many keys there are.  Only the keys of buckets with more rows than that, where
    there are any, are then counted one by one.  Columns: ``_lk0``, ``_lk1``, ... and ``_rows``.
    """
    checkpoint_dir(df.sparkSession)
    buckets = [F.pmod(F.xxhash64(*key), F.lit(KEY_BUCKETS)).cast("int") for key in keys]
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("_set"), b.alias("_bucket")) for i, b in enumerate(buckets)]))
    counts = df.select(cells.alias("_cell")).groupBy("_cell._set", "_cell._bucket").agg(F.count(F.lit(1)).alias("_rows"))
    crowded = counts.where(F.col("_rows") > hot_key_rows).select("_set", "_bucket").checkpoint()
    sets = {r["_set"] for r in crowded.select("_set").distinct().collect()}
    found = []
    for i, (key, bucket) in enumerate(zip(keys, buckets)):
        values = df.select(*[e.alias(f"_lk{j}") for j, e in enumerate(key)], bucket.alias("_bucket"))
        names = values.columns[:-1]
        if i in sets:
            few = F.broadcast(crowded.where(F.col("_set") == i).select("_bucket"))  # at most KEY_BUCKETS rows
            each = values.join(few, "_bucket", "left_semi").groupBy(*names).agg(F.count(F.lit(1)).alias("_rows"))
            found.append(each.where(F.col("_rows") > hot_key_rows).checkpoint())
        else:
            schema = T.StructType([*values.schema.fields[:-1], T.StructField("_rows", T.LongType())])
            found.append(df.sparkSession.createDataFrame([], schema))
    return found


def _shuffled_join(left: DataFrame, right: DataFrame, left_on: Sequence[Column], right_on: Sequence[Column],
                   how: str, also: Column | None, hot: DataFrame, hot_key_rows: int) -> DataFrame:
    """Join by shuffle, each key of ``hot`` spread over as many salts as its rows need."""
    lk = [f"_lk{i}" for i in range(len(left_on))]
    rk = [f"_rk{i}" for i in range(len(right_on))]
    lhs = left.select("*", *[e.alias(n) for e, n in zip(left_on, lk)])
    rhs = right.select("*", *[e.alias(n) for e, n in zip(right_on, rk)])
    any_null = reduce(lambda x, y: x | y, [F.col(c).isNull() for c in lk])
    stats = hot.agg(F.count(F.lit(1)).alias("keys"), F.sum("_rows").alias("rows")).first()
    if stats["keys"] > MOST_HOT_KEYS:
        # At most this many keys can hold more than their share of the rows.
        hot = hot.where(F.col("_rows") > stats["rows"] // MOST_HOT_KEYS)
    extra = [] if also is None else [also]
    if stats["keys"]:
        salts = hot.where(~any_null).select(*lk, F.ceil(F.col("_rows") / hot_key_rows).cast("int").alias(_SALTS))
        # The input partition's index spreads exact copies of a row over the salts
        # (a retried task keeps its index, so the salt of a row does not change).
        row_hash = F.xxhash64(F.spark_partition_id(), *[F.col(c) for c in left.columns])
        free = F.pmod(row_hash, F.lit(1 << 30))
        lhs = lhs.join(F.broadcast(salts), lk, "left").withColumn(
            _SALT, F.when(any_null, free).otherwise(F.pmod(row_hash, F.coalesce(_SALTS, F.lit(1)))).cast("int")
        )
        renamed = salts.select(*[F.col(a).alias(b) for a, b in zip(lk, rk)], _SALTS)
        rhs = rhs.join(F.broadcast(renamed), rk, "left").withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), F.coalesce(_SALTS, F.lit(1)) - 1))
        )
        extra.append(lhs[_SALT] == rhs[_SALT])
    return _output(lhs.join(rhs, [lhs[a] == rhs[b] for a, b in zip(lk, rk)] + extra, how), left, right, how)


def _broadcast_join(left: DataFrame, right: DataFrame, left_on: Sequence[Column], right_on: Sequence[Column],
                    how: str, also: Column | None) -> DataFrame:
    lhs = left.select("*", *[e.alias(f"_lk{i}") for i, e in enumerate(left_on)])
    rhs = right.select("*", *[e.alias(f"_rk{i}") for i, e in enumerate(right_on)])
    cond = [lhs[f"_lk{i}"] == rhs[f"_rk{i}"] for i in range(len(left_on))] + ([] if also is None else [also])
    return _output(lhs.join(F.broadcast(rhs), cond, how), left, right, how)


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    left_on: Sequence[Column],
    right_on: Sequence[Column],
    how: str = "left",
    max_broadcast_rows: int | None = None,
    hot_key_rows: int | None = None,
    also: Column | None = None,
) -> DataFrame:
    """Equi-join ``left`` to a lookup ``right`` on paired key expressions.

    ``left_on`` are expressions over ``left`` and ``right_on`` over ``right``
    (for instance ``fold_key`` of a text key).  ``how`` is ``left``, ``inner``,
    ``left_semi`` or ``left_anti``.  Every left row keeps all of its matches, and
    with ``how='left'`` an unmatched row keeps one row of NULLs.  ``also`` is an
    extra condition that a match must meet (for instance a date range), written
    with column names that are unique to one side.  Both bounds
    default to session settings (``strata.join.broadcastMaxRows``,
    ``strata.join.hotKeyRows``), else to the library defaults.
    """
    if fits_broadcast(right, max_broadcast_rows):
        return _broadcast_join(left, right, left_on, right_on, how, also)
    hot_key_rows = max(1, _limit(left, hot_key_rows, HOT_KEY_SETTING, HOT_KEY_ROWS))
    hot = hot_keys(left, [left_on], hot_key_rows)[0]
    return _shuffled_join(left, right, left_on, right_on, how, also, hot, hot_key_rows)


def lookup_chain(
    df: DataFrame,
    lookups: Sequence[tuple[DataFrame, Column, Column]],
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Left joins from one table to several lookups, each on one key.

    Each lookup is ``(lookup, df_key, lookup_key)``, with ``df_key`` over ``df``'s own
    columns.  Hot keys are counted once, on ``df``, for all lookups too large to
    broadcast.
    """
    hot_key_rows = max(1, _limit(df, None, HOT_KEY_SETTING, HOT_KEY_ROWS))
    large = [i for i, (lookup, _, _) in enumerate(lookups) if not fits_broadcast(lookup, max_broadcast_rows)]
    hot = dict(zip(large, hot_keys(df, [[lookups[i][1]] for i in large], hot_key_rows))) if large else {}
    out = df
    for i, (lookup, df_key, lookup_key) in enumerate(lookups):
        if i in hot:
            out = _shuffled_join(out, lookup, [df_key], [lookup_key], "left", None, hot[i], hot_key_rows)
        else:
            out = _broadcast_join(out, lookup, [df_key], [lookup_key], "left", None)
    return out


def left_lookup(
    df: DataFrame,
    lookup: DataFrame,
    df_key: Column,
    lookup_key: Column,
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Left equi-join on one key; unmatched rows get NULL lookup attributes."""
    return lookup_join(df, lookup, [df_key], [lookup_key], "left", max_broadcast_rows)


def enrich_master(
    master: DataFrame,
    sources: Sequence[tuple[DataFrame, Column, Column]],
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Chain left joins from one master table to several source systems.

    Each source is ``(lookup, master_key, lookup_key)``.  A key repeated in a
    source repeats the master row, and a master row without matches stays once.
    """
    return lookup_chain(master, sources, max_broadcast_rows)


def resolve_keys(
    fact: DataFrame,
    dimensions: Sequence[tuple[DataFrame, Column, str, str]],
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Swap natural keys for surrogate keys with left joins.

    Each dimension is ``(dim, fact_key, dim_natural_key_column, surrogate_column)``
    where ``fact_key`` is an expression over the fact and the natural key is
    matched through the same expression shape by the caller (pass folded keys for
    text).  Only the natural and surrogate key columns of a dimension take part,
    so the lookup stays narrow.  An orphan keeps its row with a NULL key; a
    natural key repeated in a dimension repeats the fact row.
    """
    lookups = [
        (dim.select(F.col(natural).alias(f"_natural{i}"), F.col(surrogate)), fact_key, F.col(f"_natural{i}"))
        for i, (dim, fact_key, natural, surrogate) in enumerate(dimensions)
    ]
    return lookup_chain(fact, lookups, max_broadcast_rows).drop(*[f"_natural{i}" for i in range(len(lookups))])


def not_in(
    child: DataFrame,
    child_key: Column,
    parent: DataFrame,
    parent_key: Column,
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Rows of ``child`` whose key is ``NOT IN`` the parent's keys, with SQL's NULL rules.

    If any parent key is NULL no row qualifies; a NULL child key qualifies only
    when the parent is empty.  The two parent facts are read with one small
    aggregate; the rest is an equi anti join, which, unlike the null-aware form
    SQL would plan, never needs to broadcast the parent or compare all pairs.
    """
    facts = parent.select(parent_key.alias("k")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("k").isNull()).alias("nulls")
    ).first()
    if facts["rows"] == 0:
        return child
    if facts["nulls"] > 0:
        return child.limit(0)
    keys = checkpointed(parent.select(parent_key.alias("_parent_key")).distinct())
    present = child.where(child_key.isNotNull())
    return lookup_join(
        present, keys, [child_key], [F.col("_parent_key")], "left_anti", max_broadcast_rows
    )


def unmatched_rows(
    df: DataFrame,
    lookups: Sequence[tuple[DataFrame, Column, str]],
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Rows of ``df`` whose key is NULL or finds no row in at least one lookup.

    Each lookup is ``(lookup, df_key, lookup_key_column)``.  Only the distinct keys of ``df``
    are compared with the lookups; its rows then meet the keys that were not found.  ``df``
    is read several times, so one that is itself a join is best stored first.
    """
    missing = F.lit(False)
    marked = df
    for i, (lookup, df_key, name) in enumerate(lookups):
        held = df.select(df_key.alias("_held")).where("_held is not null").distinct()
        known = lookup.select(F.col(name).alias("_known")).where("_known is not null")
        # Both sides are spread by the key; what remains is short unless much is amiss.
        lost = checkpointed(held.join(known, F.col("_held") == F.col("_known"), "left_anti").select(F.col("_held").alias(f"_lost{i}")))
        marked = lookup_join(marked, lost, [df_key], [F.col(f"_lost{i}")], "left", max_broadcast_rows)
        missing = missing | df_key.isNull() | F.col(f"_lost{i}").isNotNull()
    return marked.where(missing).select(*df.columns)
