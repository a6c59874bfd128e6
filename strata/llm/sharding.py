"""Shards by jump consistent hashing, with gap-free slots inside each shard.

A key jumps forward through shard numbers, each jump drawn from a hash of the
key and the shard it stands on, and stays at the last number below the shard
count.  No ring table is kept, and a larger count only lengthens the walk: when
shards are appended, a row either stays or moves into a new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.text import saved
from strata.operators.keys import with_surrogate_key

_FIRST_JUMPS = 48


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards - 1``, of a 64-bit hash ``key``.

    A walk takes about ln(shards) jumps.  All walks get 48; the rare longer one
    goes on for as many as there are shards.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def jump(at: Column, _step: Column) -> Column:
        # A fraction in (0, 1] from 53 bits of the hash.
        fraction = (F.shiftrightunsigned(F.xxhash64(key, at["next"]), 11) + 1) / F.lit(float(2**53))
        further = F.least(F.floor((at["next"] + 1) / fraction), F.lit(float(shards))).cast("long")
        moved = F.struct(at["next"].alias("shard"), further.alias("next"))
        return F.when(at["next"] < shards, moved).otherwise(at)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    walk = F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, _FIRST_JUMPS))), start, jump)
    if shards > _FIRST_JUMPS:
        rest = F.sequence(F.lit(_FIRST_JUMPS), F.lit(shards))
        walk = F.aggregate(
            F.array(walk),
            start,
            lambda _, at: F.when(at["next"] < shards, F.aggregate(rest, at, jump)).otherwise(at),
        )
    return walk["shard"].cast("int")


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its shard and its slot there.

    Columns: the key, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``,
    ``law`` (``key``: the key and the shard count decide), ``shard``, ``slot``
    (0, 1, ... within the shard in key order) and ``grown_shard`` (the shard
    after one more is appended).  A missing text counts as empty; rows without
    a key share one shard; rows that repeat a key get slots of their own.

    Only these narrow columns are shuffled, in ranges over shard and key, so
    neither a hot key nor a shard is gathered in one task.
    """
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    hashed = F.xxhash64(F.col(key))
    placed = docs.select(
        F.col(key),
        (F.octet_length(content) + 8).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_shard(hashed, shards).alias("shard"),
        jump_shard(hashed, shards + 1).alias("grown_shard"),
    )
    ordered = saved(with_surrogate_key(placed, [F.col("shard"), F.col(key)], "_place"))
    # One row per shard.
    first = ordered.groupBy(F.col("shard").alias("_shard")).agg(F.min("_place").alias("_first"))
    return ordered.join(F.broadcast(first), F.col("shard") == F.col("_shard")).select(
        key, "size", "text_crc32", "law", "shard", (F.col("_place") - F.col("_first")).alias("slot"), "grown_shard"
    )
