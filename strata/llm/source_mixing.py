"""Mix sources to target word counts with whole documents.

Each source gets a share of the word budget by weight.  Documents are counted by
exact length; per source, a bounded knapsack over these counts finds how many
documents of each length fill what is left after whole passes, and a seeded order
picks which documents of a length are taken.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.text import count_words, saved
from strata.operators.joins import lookup_join
from strata.operators.keys import with_surrogate_key

# What the greedy passes leave for the knapsack, in words, at most.
KNAPSACK_WORDS = 1 << 16


def fit_targets(sizes: Sequence[int], weights: Sequence[float], budget: float, most: float) -> list[float]:
    """Split ``budget`` by weight; no share exceeds ``most`` times its size.

    What a full source cannot take is shared again by weight among the others.
    """
    targets = [0.0] * len(sizes)
    still = set(range(len(sizes)))
    left = float(budget)
    while still:
        total = sum(weights[i] for i in still)
        full = {i for i in still if left * weights[i] / total > most * sizes[i]}
        if not full:
            for i in still:
                targets[i] = left * weights[i] / total
            break
        for i in full:
            targets[i] = float(most * sizes[i])
        left -= sum(targets[i] for i in full)
        still -= full
    return targets


def choose_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come to ``budget``.

    Takes the same fraction of every length, then long documents that still fit,
    then solves the bounded knapsack for what is left.  Never exceeds the budget
    or a count.
    """
    lengths, counts = lengths.astype(np.int64), counts.astype(np.int64)
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts
    # Exact in integers: a share of the count, rounded down.
    taken = np.array([int(c) * int(budget) // total for c in counts], dtype=np.int64)
    left = int(budget) - int((lengths * taken).sum())
    for i in np.argsort(-lengths, kind="stable"):
        if left <= KNAPSACK_WORDS:
            break
        more = min(int(counts[i] - taken[i]), (left - KNAPSACK_WORDS // 2) // int(lengths[i]))
        if more > 0:
            taken[i] += more
            left -= more * int(lengths[i])
    # Bit w of ``reached`` is set when w words can be made up from the lengths so far.
    reached, steps, inside = 1, [], (1 << (left + 1)) - 1
    for i in np.argsort(-lengths, kind="stable"):
        spare, block = min(int(counts[i] - taken[i]), left // int(lengths[i])), 1
        while spare > 0 and not reached >> left & 1:
            n = min(block, spare)
            steps.append((int(i), n, reached))
            reached |= reached << n * int(lengths[i]) & inside
            spare, block = spare - n, block * 2
    at = reached.bit_length() - 1
    for i, n, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += n
            at -= n * int(lengths[i])
    return taken


def _plan(rows: pd.DataFrame) -> pd.DataFrame:
    """Per length of one source: whole passes, and documents of one more pass."""
    rows = rows.sort_values("_length")
    lengths, counts = rows["_length"].to_numpy(), rows["_docs"].to_numpy()
    total, target = int((lengths * counts).sum()), int(round(rows["_target"].iloc[0]))
    passes = min(target // total, 10**9)
    more = choose_lengths(lengths, counts, target - passes * total)
    return pd.DataFrame({"_key": rows["_key"], "_length": lengths, "_passes": passes, "_more": more})


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    budget: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    order: str | None = None,
) -> DataFrame:
    """One row per document: how many of its words the mix takes.

    Sources in code-point order, a missing source last, weigh ``weights`` in
    turn and share ``budget`` times all words; none gets over ``most`` times its
    own words.  Columns: the key, ``size`` (words; 0 for a missing text),
    ``source_size``, ``target`` and ``taken`` (``size`` times the copies taken).
    Documents without words are never taken.  Rows that repeat a key count as
    documents of their own.  The same input and seed give the same mix: documents of a
    length are taken by the hash of ``order``, by default the key, then by the key.

    The texts are read once.  Only one row per source comes to the driver, and
    a source is planned from its counts by length, never from its documents.
    """
    spark = docs.sparkSession
    named = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    sized = saved(docs.select(F.col(key), F.xxhash64(F.col(order or key), F.lit(seed)).alias("_hash"), named.alias("_key"), count_words(F.col(text)).alias("size")))
    sources = sized.groupBy("_key").agg(F.sum("size").alias("words")).collect()
    sources.sort(key=lambda r: (r["_key"] == "", r["_key"].encode("utf-8", "surrogatepass")))
    sizes = [r["words"] for r in sources]
    shares = [weights[i % len(weights)] for i in range(len(sources))]
    targets = fit_targets(sizes, shares, budget * sum(sizes), most)
    table = spark.createDataFrame(
        [(r["_key"], size, target) for r, size, target in zip(sources, sizes, targets)],
        "_source string, source_size long, target double",
    )
    goals = F.broadcast(table)  # a row per source

    lengths = (
        sized.where("size > 0").groupBy("_key", F.col("size").alias("_length")).agg(F.count(F.lit(1)).alias("_docs"))
        .join(goals, F.col("_key") == F.col("_source"))
        .select("_key", "_length", "_docs", F.col("target").alias("_target"))
    )
    plan = lengths.groupBy("_key").applyInPandas(_plan, "_key string, _length long, _passes long, _more long")

    # A document's place among those of its source and length, in seeded order.
    places = [F.col("_key"), F.col("size"), F.col("_hash"), F.col(key)]
    placed = saved(with_surrogate_key(sized, places, "_place"))
    first = placed.groupBy(F.col("_key").alias("_of"), F.col("size").alias("_long")).agg(F.min("_place").alias("_first"))
    picks = saved(
        first.join(plan, (F.col("_of") == F.col("_key")) & (F.col("_long") == F.col("_length")))
        .select("_of", "_long", "_first", "_passes", "_more")
    )
    chosen = lookup_join(placed, picks, [F.col("_key"), F.col("size")], [F.col("_of"), F.col("_long")])
    copies = F.col("_passes") + F.when(F.col("_place") - F.col("_first") < F.col("_more"), 1).otherwise(0)
    return chosen.join(goals, F.col("_key") == F.col("_source")).select(
        key, "size", "source_size", "target", F.coalesce(F.col("size") * copies, F.lit(0)).cast("long").alias("taken")
    )
