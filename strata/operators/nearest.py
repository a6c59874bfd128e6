"""The most similar vectors of every vector, through lists around learnt centres.

Vectors are spread over lists, one around each centre, and every vector is compared with
the lists nearest to it.  How many lists that takes is measured: for a sample of vectors
the true neighbours are found in one pass over all vectors, and so many lists are searched
that they hold the wanted share of them.  Equal vectors are searched once, and a list is
compared in blocks of bounded size, so that a crowded list is shared among tasks.

A vector travels once to each list that it searches, while comparing within a list is
cheap.  So lists are about as large as a block: many small ones would hold the same
neighbours, but send each vector to many more places.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.config import checkpointed
from strata.operators.joins import lookup_join

# Vectors that a list holds on average, and the most lists there are.
LIST_ROWS = 12_000
MOST_LISTS = 16_384
# Vectors on each side of a block of comparisons.
BLOCK_ROWS = 16_000
# Vectors whose true neighbours are looked up to choose the number of lists to search.
PROBES = 256


def unit_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """``_id``, ``_unit`` (length one) and ``_size`` of all vectors that have a direction.

    Those that are NULL, empty or all zero, or hold a NULL or non-finite number, have none.
    """
    given = df.select(F.col(key).alias("_id"), F.col(vector).cast("array<double>").alias("_v")).where(
        F.col("_id").isNotNull() & (F.size("_v") > 0) & ~F.exists("_v", lambda x: x.isNull() | F.isnan(x))
    )
    # Scaled by the largest number first, so that no square overflows or vanishes.
    scaled = given.withColumn("_top", F.array_max(F.transform("_v", F.abs))).where((F.col("_top") > 0) & (F.col("_top") < float("inf")))
    scaled = scaled.select("_id", F.transform("_v", lambda x: x / F.col("_top")).alias("_v"))
    norm = F.sqrt(F.aggregate("_v", F.lit(0.0), lambda total, x: total + x * x))
    unit = scaled.select("_id", "_v", norm.alias("_norm"))
    return unit.select("_id", F.transform("_v", lambda x: (x / F.col("_norm")).cast("float")).alias("_unit"), F.size("_v").alias("_size"))


def learn_centres(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Directions of ``lists`` groups of the sample's vectors (spherical k-means)."""
    centres = sample[np.random.default_rng(7).choice(len(sample), lists, replace=False)]
    for _ in range(rounds):
        nearest = np.concatenate([(sample[i : i + 4096] @ centres.T).argmax(axis=1) for i in range(0, len(sample), 4096)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centres)
    return centres.astype(np.float32)


def _stacked(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float32)


def lists_to_search(vectors: DataFrame, sample: pd.DataFrame, centres: np.ndarray, k: int, share: float) -> int:
    """How many of its nearest lists a vector must search to find ``share`` of its true neighbours."""
    ids, asked = sample["_id"].to_numpy(), _stacked(sample["_unit"])

    def best(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            units = _stacked(rows["_unit"])
            alike = np.where(rows["_id"].to_numpy()[None] == ids[:, None], -2, asked @ units.T)
            top = np.argpartition(-alike, min(k, len(units)) - 1, axis=1)[:, :k]
            at = np.repeat(np.arange(len(ids)), top.shape[1])
            home = (units[np.unique(top)] @ centres.T).argmax(axis=1)
            yield pd.DataFrame({"probe": at, "alike": alike[at, top.ravel()], "home": home[np.searchsorted(np.unique(top), top.ravel())]})

    found = vectors.select("_id", "_unit").mapInPandas(best, "probe int, alike float, home int").where("alike > -2")
    # Tasks send k rows a probe and batch; of each probe k are kept.
    merged = found.selectExpr("*", "row_number() over (partition by probe order by alike desc) as n").where(f"n <= {k}")
    true = merged.select("probe", "home").toPandas()
    order = np.argsort(np.argsort(-(asked @ centres.T), axis=1), axis=1)
    needed = np.sort(order[true["probe"], true["home"]])
    return int(needed[min(len(needed) - 1, ceil(share * len(needed)))]) + 1 if len(needed) else 1


def _with_lists(vectors: DataFrame, centres: np.ndarray, searched: int) -> DataFrame:
    """Each vector with its ``searched`` nearest lists, its own one first."""

    def nearest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            found = []
            for i in range(0, len(rows), 1024):
                far = -(_stacked(rows["_unit"].iloc[i : i + 1024]) @ centres.T)
                some = np.argpartition(far, searched - 1, axis=1)[:, :searched]
                found += list(np.take_along_axis(some, np.take_along_axis(far, some, 1).argsort(axis=1, kind="stable"), 1))
            yield rows.assign(_lists=found)

    return vectors.mapInPandas(nearest, "_id long, _unit array<float>, _size int, _lists array<int>")


def _compare(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` most similar members of a block for each vector that searches it."""
    members, asking = rows[rows["_member"]], rows[~rows["_member"]]
    if members.empty or asking.empty:
        return pd.DataFrame({"_id": [], "_near": [], "_alike": []})
    units, ids, found = _stacked(members["_unit"]), members["_id"].to_numpy(), []
    for i in range(0, len(asking), 256):
        part = asking.iloc[i : i + 256]
        own = part["_id"].to_numpy()
        alike = np.where(own[:, None] == ids[None], -2, _stacked(part["_unit"]) @ units.T)
        top = np.argpartition(-alike, min(k, len(ids)) - 1, axis=1)[:, :k]
        found.append(pd.DataFrame({
            "_id": np.repeat(own, top.shape[1]), "_near": ids[top.ravel()], "_alike": np.take_along_axis(alike, top, 1).ravel(),
        }))
    every = pd.concat(found)
    return every[every["_alike"] > -2]


def _search(assigned: DataFrame, k: int) -> DataFrame:
    """``_id``, ``_near`` and ``_alike``: the ``k`` best of all searched lists, compared in blocks."""
    members = assigned.select("_id", "_unit", "_size", F.col("_lists")[0].alias("_list"))
    asking = assigned.select("_id", "_unit", "_size", F.explode("_lists").alias("_list"))
    blocks = lambda side: F.ceil(F.count_if(F.col("_side") == side) / BLOCK_ROWS).cast("int")
    sides = members.select("_size", "_list", F.lit(0).alias("_side")).union(asking.select("_size", "_list", F.lit(1)))
    plan = checkpointed(sides.groupBy(F.col("_size").alias("_s"), F.col("_list").alias("_l")).agg(
        F.greatest(blocks(0), F.lit(1)).alias("_m"), F.greatest(blocks(1), F.lit(1)).alias("_q")
    ))

    def blocked(df: DataFrame, own: str, other: str, member: bool) -> DataFrame:
        planned = lookup_join(df, plan, [F.col("_size"), F.col("_list")], [F.col("_s"), F.col("_l")], "inner")
        mine = F.pmod(F.xxhash64("_id"), F.col(own)).cast("int")
        theirs = F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        return planned.select(
            "_id", "_unit", "_size", "_list", F.lit(member).alias("_member"),
            mine.alias("_i" if member else "_j"), theirs.alias("_j" if member else "_i"),
        )

    both = blocked(members, "_m", "_q", True).unionByName(blocked(asking, "_q", "_m", False))
    near = both.groupBy("_size", "_list", "_i", "_j").applyInPandas(lambda rows: _compare(rows, k), "_id long, _near long, _alike double")
    return near.selectExpr("*", "row_number() over (partition by _id order by _alike desc, _near) as _n").where(f"_n <= {k}").drop("_n")


def nearest_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 10, share: float = 0.96) -> DataFrame:
    """The ``k`` vectors with the highest cosine similarity to each vector.

    Columns: the key, ``rank`` from 1, ``neighbour_id`` and ``similarity``.  ``key`` is a whole
    number that names one row.  Only vectors of the same length are compared, and those
    without a direction (``unit_vectors``) are left out.  ``share`` of the true neighbours is
    found, as measured on ``PROBES`` vectors; with up to ``LIST_ROWS`` vectors, all are.
    """
    units = checkpointed(unit_vectors(df, key, vector))
    # Of equal vectors one is searched; no vector needs more than k + 1 of them as neighbours.
    distinct = checkpointed(units.groupBy("_unit").agg(F.min("_id").alias("_id"), F.first("_size").alias("_size")))
    named = distinct.select(F.col("_unit").alias("_u"), F.col("_id").alias("_class"))
    members = checkpointed(lookup_join(units, named, [F.col("_unit")], [F.col("_u")], "inner").select("_id", "_class"))
    first = members.selectExpr("*", "row_number() over (partition by _class order by _id) as _n").where(f"_n <= {k + 1}")
    kept = checkpointed(first.groupBy(F.col("_class").alias("_of")).agg(F.collect_list("_id").alias("_ids")))

    near = None
    for size, count in distinct.groupBy("_size").count().collect():  # one row per length
        vectors = distinct.where(F.col("_size") == size).select("_id", "_unit", "_size")
        lists = min(MOST_LISTS, ceil(count / LIST_ROWS))
        if lists == 1:
            assigned = vectors.withColumn("_lists", F.array(F.lit(0)))
        else:
            sample = vectors.orderBy(F.xxhash64("_id")).limit(max(PROBES, 8 * lists)).select("_id", "_unit").toPandas()
            centres = learn_centres(_stacked(sample["_unit"]), min(lists, len(sample)))
            assigned = checkpointed(_with_lists(vectors, centres, lists_to_search(vectors, sample[:PROBES], centres, k, share)))
        found = _search(assigned, k)
        near = found if near is None else near.union(found)
    itself = distinct.select("_id", F.col("_id").alias("_near"), F.lit(2.0).alias("_alike"))  # before all others
    near = itself if near is None else near.union(itself)

    named_near = lookup_join(near, kept, [F.col("_near")], [F.col("_of")], "inner").select("_id", "_alike", F.explode("_ids").alias("_near"))
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("_alike")).alias("_far"), "_near")))
    best = checkpointed(named_near.groupBy(F.col("_id").alias("_of")).agg(F.slice(ordered, 1, k + 1).alias("_best")))
    each = lookup_join(members, best, [F.col("_class")], [F.col("_of")], "inner")
    others = F.slice(F.filter("_best", lambda x: x["_near"] != F.col("_id")), 1, k)
    return each.select(F.col("_id").alias(key), F.posexplode(others).alias("_at", "_found")).select(
        key, (F.col("_at") + 1).alias("rank"), F.col("_found._near").alias("neighbour_id"),
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), -F.col("_found._far"))).alias("similarity"),
    )
