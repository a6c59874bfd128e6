"""A trie of conversations: which of them begin alike, and what sharing these beginnings saves.

A node is a distinct beginning of one or more turns, known by a digest; the root is the
empty beginning.  Subtrees of bounded size are dealt to tasks.  A task gives each of its
nodes a slot by a minimal perfect hash, so that counts lie in flat arrays, finds the
slot of each parent, and sums the arrays upwards, the deepest nodes first.  The few
nodes above these subtrees are summed by Spark, twice as far up with every join, so
neither a beginning that all conversations share nor a very long one gathers in a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.config import target_partitions
from strata.llm.text import saved
from strata.operators.joins import lookup_join

_EMPTY = hashlib.sha256().hexdigest()
_BLOCK_BITS = 9  # ids of a node are joined in blocks of at most this many, as a power of two


class SlotTable:
    """A minimal perfect hash of distinct 128-bit keys: each has its own slot, and no slot is free.

    Keys that meet no other at one level get the next slots; the rest try again a level
    further.  The keys are kept by slot, so a key that isn't in the table is told apart.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray):
        self._levels: list[np.ndarray] = []
        left, used = np.arange(len(high)), 0
        while len(left):
            at = self._places(high[left], low[left], len(self._levels), 2 * len(left) + 1)
            alone = np.bincount(at, minlength=2 * len(left) + 1) == 1
            self._levels.append(np.where(alone, used + np.cumsum(alone) - 1, -1))
            used += int(alone.sum())
            left = left[~alone[at]]
        slots = self._slots(high, low)
        self.high, self.low = np.empty_like(high), np.empty_like(low)
        self.high[slots], self.low[slots] = high, low

    @staticmethod
    def _places(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (high.view(np.uint64) ^ np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15) + low.view(np.uint64)
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed >> np.uint64(17)) % np.uint64(size)).astype(np.int64)

    def _slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        slots = np.full(len(high), -1)
        for level, ranks in enumerate(self._levels):
            open_ones = np.flatnonzero(slots < 0)
            slots[open_ones] = ranks[self._places(high[open_ones], low[open_ones], level, len(ranks))]
        return slots

    def find(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for those not in the table."""
        if not len(self.high):
            return np.full(len(high), -1)
        slots = self._slots(high, low)
        return np.where((slots >= 0) & (self.high[slots] == high) & (self.low[slots] == low), slots, -1)


def sum_subtrees(nodes: pa.Table) -> pa.Table:
    """Children, leaves and saved bytes of every node, summed over its subtree as far as it is in ``nodes``.

    Adds ``n_children``, ``n_leaves``, ``saved`` and ``parent``, the conversation of the
    parent, null where the parent isn't in the table.
    """
    def column(name: str) -> np.ndarray:
        return nodes[name].to_numpy()

    table = SlotTable(column("high"), column("low"))
    slot = table.find(column("high"), column("low"))
    row_of = np.empty(len(slot), np.int64)
    row_of[slot] = np.arange(len(slot))
    above = table.find(column("up_high"), column("up_low"))[row_of]
    depth = column("depth")[row_of]
    children = np.bincount(above[above >= 0], minlength=len(above))
    leaves = (children == 0).astype(np.int64)
    saved_bytes = ((column("n_convs") - 1) * column("size"))[row_of]
    deepest_first = np.argsort(-depth, kind="stable")
    for level in np.split(deepest_first, np.flatnonzero(np.diff(depth[deepest_first])) + 1):
        level = level[above[level] >= 0]
        np.add.at(leaves, above[level], leaves[level])
        np.add.at(saved_bytes, above[level], saved_bytes[level])
    parents = pa.array(row_of[above[slot]], mask=above[slot] < 0)
    for name, values in (("n_children", children), ("n_leaves", leaves), ("saved", saved_bytes)):
        nodes = nodes.append_column(name, pa.array(values[slot].astype(np.int64)))
    return nodes.append_column("parent", nodes["conv"].take(parents))


def turn_digests(conversations: DataFrame) -> DataFrame:
    """Each turn's ``conv_id``, ``place`` in its conversation from 1, ``digest`` of role and text, and text ``size`` in UTF-8.

    Turns without a number come first; ties go by role, then text.  A missing role or text is empty.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    content = F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text")
    return turns.select(
        "conv_id", F.row_number().over(order).cast("long").alias("place"), F.sha2(content, 256).alias("digest"),
        F.octet_length("text").cast("long").alias("size"),
    )


def _paths(turns: DataFrame) -> DataFrame:
    """Every beginning of every conversation: its ``key``, its parent's key ``up``, and the turns ``left`` from it on."""
    whole = Window.partitionBy("conv")
    so_far = whole.orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marks = [F.xxhash64(F.lit(seed), "place", "digest") for seed in ("high", "low")]
    marked = turns.select(F.struct("conv_id").alias("conv"), "place", "size", marks[0].alias("_h"), marks[1].alias("_l"))
    # Each turn's mark depends on its place, so the marks of a beginning can be joined in any order.
    keyed = marked.select(
        "conv", F.col("place").alias("depth"), "size", "_h", "_l", F.bit_xor("_h").over(so_far).alias("high"),
        F.bit_xor("_l").over(so_far).alias("low"), F.count(F.lit(1)).over(whole).alias("_turns"),
    )
    up = F.struct(F.col("high").bitwiseXOR(F.col("_h")).alias("high"), F.col("low").bitwiseXOR(F.col("_l")).alias("low"))
    left = F.col("_turns") - F.col("depth") + 1
    first = F.col("depth") == 1
    return keyed.select("conv", "depth", "size", F.struct("high", "low").alias("key"), F.when(first, _root()).otherwise(up).alias("up"), left.alias("left"))


def _root() -> Column:
    zero = F.lit(0).cast("long")
    return F.struct(zero.alias("high"), zero.alias("low"))


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each ``key``, ascending and joined by commas.

    Ids are joined in blocks first; the blocks of a node then stream through one task.
    """
    number = F.col("conv.conv_id")
    blocks = ends.groupBy("key", F.shiftright(number, _BLOCK_BITS).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list(number)), ",").alias("ids"), F.count(number).alias("n")
    ).select("key.high", "key.low", "block", F.when(F.col("n") > 0, F.col("ids")).otherwise("null").alias("ids"))

    def digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for frame in frames:
            done = []
            for high, low, ids in zip(frame["high"], frame["low"], frame["ids"]):
                if (high, low) == current:
                    state.update(b"," + ids.encode())
                    continue
                if current:
                    done.append((*current, state.hexdigest()))
                current, state = (high, low), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["high", "low", "ends"])
        if current:
            yield pd.DataFrame([(*current, state.hexdigest())], columns=["high", "low", "ends"])

    order = [F.col("high"), F.col("low"), F.col("block").asc_nulls_first()]
    hashed = blocks.repartition("high", "low").sortWithinPartitions(*order).select("high", "low", "ids").mapInPandas(
        digests, "high long, low long, ends string"
    )
    return hashed.select(F.struct("high", "low").alias("_ended"), "ends")


def _sum_crown(crown: DataFrame, deepest: int) -> DataFrame:
    """Sum ``n_leaves`` and ``saved`` of the nodes above the dealt subtrees over all nodes below them.

    After each step a node holds the sums of twice as many levels, and ``_far`` is its ancestor above these.
    """
    crown = crown.withColumn("_far", F.col("up"))
    for _ in range(deepest.bit_length()):
        gained = crown.where(F.col("_far").isNotNull()).groupBy(F.col("_far").alias("_to")).agg(
            F.sum("n_leaves").alias("_leaves"), F.sum("saved").alias("_saved")
        )
        further = crown.select(F.col("key").alias("_at"), F.col("_far").alias("_next"))
        crown = saved(
            crown.join(gained, F.col("key") == F.col("_to"), "left").join(further, F.col("_far") == F.col("_at"), "left")
            .withColumn("n_leaves", F.col("n_leaves") + F.coalesce("_leaves", F.lit(0)))
            .withColumn("saved", F.col("saved") + F.coalesce("_saved", F.lit(0)))
            .withColumn("_far", F.col("_next")).drop("_to", "_leaves", "_saved", "_at", "_next")
        )
    return crown.drop("_far")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, most: int = 1 << 18) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one included.

    ``turns`` come from ``turn_digests``; ``conversations`` (``conv_id``) names all
    conversations, also those without a turn.  Columns: ``conv_id``, the smallest
    conversation that begins so; ``depth``, its turns; ``parent_conv_id``, that of the
    beginning one turn shorter; ``n_convs``, how many conversations begin so;
    ``n_children`` and ``n_leaves``, the beginnings one turn longer and those below that
    go no further; ``saved_tokens``, the UTF-8 bytes of last turns that needn't be repeated
    if conversations share beginnings, for this one and all longer ones; ``ends_sha256``, a digest
    of the conversations that end here.  Turns without a ``conv_id`` form one
    conversation, the smallest of all, written ``null`` in that digest.  Without any conversation
    there are no rows.  A task sums subtrees that hold at most ``most`` turns each.
    """
    spark = turns.sparkSession
    paths = saved(_paths(turns))
    ids = (turns if conversations is None else conversations).select(F.struct("conv_id").alias("conv")).distinct()
    last = paths.where("left = 1").select(F.col("conv").alias("_conv"), F.col("key").alias("_key"))
    ends = saved(ids.join(last, F.col("conv") == F.col("_conv"), "left").select("conv", F.coalesce("_key", _root()).alias("key")))

    nodes = saved(paths.groupBy("key").agg(
        F.min("up").alias("up"), F.min("depth").alias("depth"), F.min("conv").alias("conv"),
        F.count(F.lit(1)).alias("n_convs"), F.max("size").alias("size"), F.sum("left").alias("room"),
    ))
    root = ends.agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        _root().alias("key"), F.lit(None).cast("struct<high:bigint,low:bigint>").alias("up"), F.lit(0).cast("long").alias("depth"),
        "conv", "n_convs", F.lit(0).cast("long").alias("size"), F.lit(None).cast("long").alias("room"),
    )
    above = saved(nodes.where(F.col("room") > most).unionByName(root))

    # A node's subtree is found through its smallest conversation, which passes through all nodes above it too.
    crowned = above.select(F.col("key").alias("_crown"))
    tops = lookup_join(paths, crowned, [F.col("key")], [F.col("_crown")], "left_anti").groupBy(
        F.col("conv").alias("_conv")
    ).agg(F.min_by("key", "depth").alias("top"))
    below = nodes.where(F.col("room") <= most)
    shards = max(target_partitions(spark), nodes.count() // most + 1)
    dealt = below.join(tops, F.col("conv") == F.col("_conv")).select(
        F.pmod(F.xxhash64("top"), F.lit(shards)).alias("shard"), F.col("key.high").alias("high"), F.col("key.low").alias("low"),
        F.col("up.high").alias("up_high"), F.col("up.low").alias("up_low"), "depth", "conv", "n_convs", "size",
    )
    schema = (
        "shard long, high long, low long, up_high long, up_low long, depth long, conv struct<conv_id:bigint>, n_convs long, "
        "size long, n_children long, n_leaves long, saved long, parent struct<conv_id:bigint>"
    )
    summed = saved(dealt.groupBy("shard").applyInArrow(sum_subtrees, schema).select(
        F.struct("high", "low").alias("key"), F.struct(F.col("up_high").alias("high"), F.col("up_low").alias("low")).alias("up"),
        "depth", "conv", "n_convs", "n_children", "n_leaves", "saved", "parent",
    ))

    # Subtrees hand their sums to the nodes above, whose own children count too.
    handed = summed.where("parent is null").groupBy(F.col("up").alias("_to")).agg(
        F.count(F.lit(1)).alias("_below"), F.sum("n_leaves").alias("_leaves"), F.sum("saved").alias("_saved")
    )
    inner = above.where("up is not null").groupBy(F.col("up").alias("_over")).agg(F.count(F.lit(1)).alias("_inner"))
    zero = F.lit(0).cast("long")
    crown = saved(
        above.join(handed, F.col("key") == F.col("_to"), "left").join(inner, F.col("key") == F.col("_over"), "left")
        .withColumn("n_children", F.coalesce("_below", zero) + F.coalesce("_inner", zero))
        .withColumn("n_leaves", F.when(F.col("n_children") == 0, 1).otherwise(F.coalesce("_leaves", zero)))
        .withColumn("saved", (F.col("n_convs") - 1) * F.col("size") + F.coalesce("_saved", zero))
        .select("key", "up", "depth", "conv", "n_convs", "n_children", "n_leaves", "saved")
    )
    crown = _sum_crown(crown, crown.agg(F.max("depth")).first()[0] or 0)

    everything = summed.unionByName(crown.withColumn("parent", F.lit(None).cast("struct<conv_id:bigint>")))
    named = above.select(F.col("key").alias("_crown"), F.col("conv").alias("_crown_conv"))
    whole = lookup_join(everything, named, [F.col("up")], [F.col("_crown")])
    return whole.join(_end_digests(ends), F.col("key") == F.col("_ended"), "left").select(
        F.col("conv.conv_id").alias("conv_id"), "depth", F.coalesce("parent", "_crown_conv")["conv_id"].alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"), F.coalesce("ends", F.lit(_EMPTY)).alias("ends_sha256"),
    )
