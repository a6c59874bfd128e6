"""Near-duplicate groups through an LSH forest of MinHash signatures.

Documents with the same set of shingles (words in a row) form one class.  Each class gets a
MinHash signature, and several sorted orders of all signatures are made, each
starting at other positions.  Classes that share a prefix in an order are its
region.  In a crowded region, classes propose links to their neighbours in the order,
with which they share the longest prefix, and to the region's centre; it is then cut at
the next position, again and again, until its parts are small.  Proposed links are confirmed on the full sets.  Where a
crowded region still holds several groups after that, their sets are compared in
blocks, so that no link between them is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.config import target_partitions
from strata.llm.components import connected_components
from strata.llm.text import map_keyed, saved, thrifty
from strata.operators.joins import lookup_join

# Orders, and the positions that a region shares: two sets with a similarity of 0.8
# meet in none of the orders with a probability of about 1 in 50,000.
ORDERS = 16
DEPTH = 3
POSITIONS = ORDERS * DEPTH
# Agreeing positions from which a link is worth confirming: four standard errors below 0.8.
LEAST_AGREEMENT = 27
# Rows of a region that are held at once, and up to which all good pairs are proposed.
CROWDED = 4096
SMALL = 32
# Neighbours in sorted order that a member of a larger region proposes, beside its centre.
PARTNERS = 3
# Sets, and shingles in them, on each side of a block of comparisons.
BLOCK_SETS = 2_000
BLOCK_PAIRS = 1_500_000

_RANDOM = np.random.default_rng(20_011)
_FACTORS = _RANDOM.integers(0, 1 << 32, POSITIONS, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_OFFSETS = _RANDOM.integers(0, 1 << 32, POSITIONS, dtype=np.uint64).astype(np.uint32)
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0xFF51AFD7ED558CCD))


def shingle_hashes(text: str | None, length: int = 5) -> np.ndarray:
    """The distinct runs of ``length`` words, A-Z lower-cased, as sorted 64-bit hashes.

    A text of fewer words is one shingle; a text without words has none.
    """
    words = [xxhash.xxh3_64_intdigest(w) for w in (text or "").encode("utf-8", "surrogatepass").lower().split()]
    hashes = np.array(words, np.uint64)
    if not words:
        return hashes
    length = min(length, len(words))
    runs = np.zeros(len(words) - length + 1, np.uint64)
    for i in range(length):
        runs = runs * _MIX[0] + hashes[i : i + len(runs)] * _MIX[1]
    runs = (runs ^ (runs >> np.uint64(32))) * _MIX[2]
    return np.unique(runs ^ (runs >> np.uint64(29)))


def signature(hashes: np.ndarray) -> bytes:
    """16 bits of the smallest value at each position, for a set that isn't empty."""
    low = (hashes >> np.uint64(16)).astype(np.uint32)
    least = np.full(POSITIONS, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), 4096):  # bounded memory for very long texts
        part = low[i : i + 4096, None] * _FACTORS + _OFFSETS
        np.minimum(least, part.min(axis=0), out=least)
    # The upper bits of a minimum are mostly zero, so the kept ones are mixed first.
    return ((least * np.uint32(0x85EBCA6B)) >> np.uint32(16)).astype(">u2").tobytes()


def _describe(frames: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    def described(text: str | None) -> tuple[int, bytes | None, bytes | None]:
        found = shingle_hashes(text, length)
        return (len(found), xxhash.xxh3_128_digest(found.tobytes()), signature(found)) if len(found) else (0, None, None)

    for rows in frames:
        each = pd.DataFrame([described(t) for t in rows["_text"]], columns=["n_shingles", "_class", "_signature"])
        each.insert(0, "_id", rows["_id"].to_numpy())
        yield each


def _region_links(ids: np.ndarray, rows: np.ndarray, depth: int) -> tuple[list[np.ndarray], int]:
    """Pairs of ids that one sorted region proposes, and its centre's row.

    Up to ``SMALL`` classes propose all good pairs.  In a larger region everyone proposes the
    next ones in sorted order, which share the longest prefix with it, and the centre: the
    class closest to the values that are most common.  The region is then cut where the next
    position changes, until its parts are small, so a part is as deep as it is crowded.
    """
    n = len(ids)
    if n <= SMALL:
        agree = (rows[:, None] == rows[None]).sum(axis=2)
        a, b = np.nonzero(np.triu(agree >= LEAST_AGREEMENT, 1))
        return [np.stack([ids[a], ids[b]], axis=1)], int(agree.sum(axis=1).argmax())
    found = []
    for step in range(1, PARTNERS + 1):
        good = np.flatnonzero((rows[step:] == rows[:-step]).sum(axis=1) >= LEAST_AGREEMENT)
        found.append(np.stack([ids[good], ids[good + step]], axis=1))
    ordered = np.sort(rows, axis=0)
    common = np.array([_most_common(column) for column in ordered.T], rows.dtype)
    centre = int((rows == common).sum(axis=1).argmax())
    near = np.flatnonzero((rows == rows[centre]).sum(axis=1) >= LEAST_AGREEMENT)
    found.append(np.stack([ids[near], np.full(len(near), ids[centre])], axis=1))
    while depth < POSITIONS and rows[0, depth] == rows[-1, depth]:
        depth += 1
    if depth < POSITIONS:
        cuts = np.r_[0, np.flatnonzero(np.diff(rows[:, depth].astype(np.int32))) + 1, n]
        for start, end in zip(cuts, cuts[1:]):
            if end - start > 1:
                found += _region_links(ids[start:end], rows[start:end], depth + 1)[0]
    return found, centre


def _most_common(ordered: np.ndarray) -> int:
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    return ordered[starts[np.diff(np.r_[starts, len(ordered)]).argmax()]]


def _propose(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Walk sorted orders region by region; regions may go on in the next batch."""
    ids, orders = np.zeros(0, np.int64), np.zeros(0, np.int32)
    rows = np.zeros((0, POSITIONS), np.uint16)

    def links(ids: np.ndarray, orders: np.ndarray, rows: np.ndarray) -> pd.DataFrame:
        same = (orders[1:] == orders[:-1]) & (rows[1:, :DEPTH] == rows[:-1, :DEPTH]).all(axis=1)
        edges = np.flatnonzero(np.diff(np.r_[False, same, False].astype(np.int8)))
        found = [np.zeros((0, 3), np.int64)]
        for start, end in edges.reshape(-1, 2):
            crowded = end + 1 - start > SMALL
            for pairs in _region_links(ids[start : end + 1], rows[start : end + 1], DEPTH)[0]:
                found.append(np.column_stack([np.sort(pairs, axis=1), np.full(len(pairs), crowded)]))
        pairs = np.concatenate(found)
        pairs = np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)
        return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1], "crowded": pairs[:, 2] == 1})

    for frame in frames:
        new = np.frombuffer(b"".join(frame["_row"]), ">u2").reshape(-1, POSITIONS).astype(np.uint16)
        ids, orders = np.r_[ids, frame["_id"].to_numpy(np.int64)], np.r_[orders, frame["_order"].to_numpy(np.int32)]
        rows = np.concatenate([rows, new])
        last = (orders == orders[-1]) & (rows[:, :DEPTH] == rows[-1, :DEPTH]).all(axis=1)
        cut = int(last.argmax())  # the last region starts here
        if cut:
            yield links(ids[:cut], orders[:cut], rows[:cut])
        ids, orders, rows = ids[cut:], orders[cut:], rows[cut:]
        while len(ids) > CROWDED:
            yield links(ids[:CROWDED], orders[:CROWDED], rows[:CROWDED])
            # The centre goes on to the next part of a crowded region.
            centre = _region_links(ids[:CROWDED], rows[:CROWDED], DEPTH)[1]
            ids, orders, rows = (np.concatenate([x[centre : centre + 1], x[CROWDED:]]) for x in (ids, orders, rows))
    if len(ids):
        yield links(ids, orders, rows)


def propose_links(classes: DataFrame) -> DataFrame:
    """Distinct pairs ``a < b`` of class ids that some order of the forest brings together.

    ``crowded`` tells that a pair comes from a region too large to propose all of its pairs.
    """
    width = 2 * DEPTH
    turned = [
        F.struct(
            F.lit(t).alias("_order"),
            F.concat(F.expr(f"substring(_signature, {t * width + 1})"), F.expr(f"substring(_signature, 1, {t * width})")).alias("_row"),
        )
        for t in range(ORDERS)
    ]
    forest = classes.select("_id", F.inline(F.array(*turned)))
    ranged = forest.repartitionByRange(target_partitions(classes.sparkSession), "_order", "_row", "_id")
    proposed = ranged.sortWithinPartitions("_order", "_row", "_id").mapInPandas(thrifty(_propose), "a long, b long, crowded boolean")
    return proposed.groupBy("a", "b").agg(F.max("crowded").alias("crowded"))


def paired_sets(pairs: DataFrame, texts: DataFrame, length: int = 5) -> DataFrame:
    """``_id`` and ``_set``, the full set, of every text that occurs in a pair.

    ``texts`` holds ``_id`` and ``_text``; no other text is turned into a set or moved.
    """

    def sets_of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            yield pd.DataFrame({"_id": rows["_id"], "_set": [shingle_hashes(t, length).tobytes() for t in rows["_text"]]})

    involved = saved(pairs.select(F.explode(F.array("a", "b")).alias("_of")).distinct())
    return saved(
        lookup_join(texts, involved, [F.col("_id")], [F.col("_of")], "left_semi").mapInPandas(thrifty(sets_of), "_id long, _set binary")
    )


def confirm_links(pairs: DataFrame, sets: DataFrame, percent: int = 80) -> DataFrame:
    """The pairs whose full sets share at least ``percent`` of their union."""

    def confirmed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            keep = []
            for x, y in zip(rows["_x"], rows["_y"]):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(x) + len(y)
                if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
                    keep.append(False)
                    continue
                shared = both - len(np.unique(np.concatenate([x, y])))
                keep.append(100 * shared >= percent * (both - shared))
            yield rows.loc[np.array(keep, bool), ["a", "b"]]

    first = sets.select(F.col("_id").alias("_a"), F.col("_set").alias("_x"))
    second = sets.select(F.col("_id").alias("_b"), F.col("_set").alias("_y"))
    joined = pairs.join(first, F.col("a") == F.col("_a")).join(second, F.col("b") == F.col("_b"))
    return joined.select("a", "b", "_x", "_y").mapInPandas(thrifty(confirmed), "a long, b long")


def _compare_block(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links from the rows outside the largest group to others, one per row and group."""
    outside = rows["_outside"].to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in rows["_set"]]
    sizes = np.array([len(x) for x in sets])
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    # Only shingles that occur on both sides can be shared.
    both = np.bincount(place[outside[owner]], minlength=len(values)) * np.bincount(place[~outside[owner]], minlength=len(values))
    column = np.where(both > 0, np.cumsum(both > 0) - 1, -1)[place]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    number = np.where(outside, np.cumsum(outside), np.cumsum(~outside)) - 1
    shared = np.zeros((int(outside.sum()), int((~outside).sum())), np.float32)
    for start in range(0, int((both > 0).sum()), 2048):
        a, b = np.searchsorted(column, [start, start + 2048])
        sides = []
        for side, n in ((outside, shared.shape[0]), (~outside, shared.shape[1])):
            at = np.flatnonzero(side[owner[a:b]]) + a
            held = np.zeros((n, 2048), np.float32)
            held[number[owner[at]], column[at] - start] = 1
            sides.append(held)
        shared += sides[0] @ sides[1].T
    ids, groups = rows["_id"].to_numpy(), rows["_group"].to_numpy()
    union = sizes[outside][:, None] + sizes[~outside][None] - shared
    x, y = np.nonzero((100 * shared >= percent * union) & (groups[outside][:, None] != groups[~outside][None]))
    _, first = np.unique(np.column_stack([x, groups[~outside][y]]), axis=0, return_index=True)
    return pd.DataFrame({"a": ids[outside][x[first]], "b": ids[~outside][y[first]]})


def link_crowded_groups(pairs: DataFrame, groups: DataFrame, sets: DataFrame, percent: int = 80) -> DataFrame | None:
    """Links between groups that a crowded region brought together but no confirmed pair joined.

    Such groups are compared set by set: all but the largest one of a region with
    everything in it.  Both sides are cut into blocks of bounded size, and each block
    gives at most one link per set and group.  None if no groups are left apart.
    """
    known = groups.select(F.col("node").alias("_node"), F.col("component").alias("_group"))
    apart = pairs.where("crowded").select("a", "b")
    for end in ("a", "b"):
        apart = lookup_join(apart, known, [F.col(end)], [F.col("_node")]).select(
            *[F.coalesce("_group", end).alias(end) if c == end else F.col(c) for c in ("a", "b")]
        )
    apart = saved(apart.where("a <> b").distinct())
    if apart.isEmpty():
        return None
    regions = saved(connected_components(apart).select(F.col("node").alias("_of"), F.col("component").alias("_region")))
    grouped = lookup_join(sets, known, [F.col("_id")], [F.col("_node")]).select(
        "_id", "_set", F.coalesce("_group", "_id").alias("_group")
    )
    members = saved(lookup_join(grouped, regions, [F.col("_group")], [F.col("_of")], "inner").select("_id", "_set", "_group", "_region"))
    by_group = members.groupBy("_region", "_group").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("_set") / 8).alias("size")
    )
    blocks = lambda n, size: F.ceil(F.greatest(n / BLOCK_SETS, size / BLOCK_PAIRS, F.lit(1)))
    total = by_group.groupBy(F.col("_region").alias("_r")).agg(
        F.sum("n").alias("n"), F.sum("size").alias("size"), F.max(F.struct("n", "size", "_group")).alias("top")
    )
    plan = saved(total.select(
        "_r", F.col("top._group").alias("_largest"), blocks(F.col("n"), F.col("size")).alias("_all"),
        blocks(F.col("n") - F.col("top.n"), F.col("size") - F.col("top.size")).alias("_rest"),
    ))
    planned = lookup_join(members, plan, [F.col("_region")], [F.col("_r")], "inner")
    hashed = F.xxhash64("_id")
    columns = ["_region", "_id", "_set", "_group"]
    everything = planned.select(
        *columns, F.lit(False).alias("_outside"), F.pmod(hashed, "_all").alias("_i"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("_rest") - 1)).alias("_j"),
    )
    rest = planned.where("_group <> _largest").select(
        *columns, F.lit(True).alias("_outside"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("_all") - 1)).alias("_i"),
        F.pmod(hashed, "_rest").alias("_j"),
    )
    return everything.union(rest).groupBy("_region", "_i", "_j").applyInPandas(
        lambda rows: _compare_block(rows, percent), "a long, b long"
    )


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 5) -> DataFrame:
    """One row per document with its near-duplicate group.

    Two documents are linked when their sets of shingles, ``length`` lower-cased
    words in a row, share at least 80 % of their union.  Columns: the key, ``n_shingles`` (size of the
    set), ``component_id`` (the smallest key reachable over links, its own
    included) and ``kept`` (true for that smallest key).  Documents without words
    are linked with nothing.  A document without a key belongs to the group of
    its text but is kept only where nothing in the group has a key; rows that
    repeat a key are one document.
    """
    source = docs.select(F.col(key).cast("long").alias("_id"), F.col(text).cast("string").alias("_text"))
    described = saved(
        map_keyed(source, "_id", lambda frames: _describe(frames, length), "n_shingles long, _class binary, _signature binary")
    )
    classes = saved(
        described.where("_class is not null").groupBy("_class")
        .agg(F.min("_id").alias("_id"), F.first("_signature").alias("_signature"))
    )
    pairs = saved(propose_links(classes.where("_id is not null")))
    sets = paired_sets(pairs, source, length)
    links = saved(confirm_links(pairs, sets))
    groups = connected_components(links)
    more = link_crowded_groups(pairs, groups, sets)
    if more is not None:
        groups = connected_components(links.union(more))
    named = lookup_join(classes.select("_class", "_id"), groups, [F.col("_id")], [F.col("node")]).select(
        F.col("_class").alias("_of"), F.coalesce("component", "_id").alias("_component")
    )
    joined = described.select("_id", "n_shingles", "_class").join(named, F.col("_class") == F.col("_of"), "left")
    component = F.when(F.col("_class").isNull(), F.col("_id")).otherwise(F.col("_component"))
    return joined.select(
        F.col("_id").alias(key), "n_shingles", component.alias("component_id"), F.col("_id").eqNullSafe(component).alias("kept")
    )
