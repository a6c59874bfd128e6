"""Match another system's customer records to known customers without a shared key.

Records and customers meet where their numbers are equal or one typing error apart: both
sides list their number with each character left out.  Every pair is then compared field
by field.  How much an agreeing or differing field says is learnt from the pairs
themselves (expectation maximisation over the few patterns that such comparisons give),
so no matched examples are needed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.config import checkpointed
from strata.functions.cleanse import fold_key
from strata.operators.joins import lookup_join

NAMES = ["first_name", "last_name"]
FIELDS = ["number", *NAMES, "marital_status", "gender", "create_date"]
# How a field compares: missing on a side, different, one edit apart, equal.
MISSING, DIFFERENT, CLOSE, EQUAL = range(4)
# Customers up to which a misspelt number alone is a reason to compare; a more common one needs a name as well.
COMMON_NUMBER = 1_000
LEAST_SCORE = 0.5


def _described(df: DataFrame, key: str) -> DataFrame:
    """One row per distinct description, with its smallest key; empty text counts as missing."""
    text = [F.nullif(fold_key(F.ltrim(F.col(c).cast("string"))), F.lit("")).alias(c) for c in FIELDS]
    return df.select(F.col(key).alias("_key"), *text).groupBy(*FIELDS).agg(F.min("_key").alias("_key"))


def _spellings(df: DataFrame) -> DataFrame:
    """A row for the number itself and for each way to leave out one of its characters."""
    cut = F.transform(
        F.sequence(F.lit(1), F.length("number")),
        lambda i: F.concat(F.substring("number", F.lit(1), i - 1), F.substring("number", i + 1, F.length("number"))),
    )
    known = df.where("number is not null")
    return known.withColumn("_spelling", F.explode(F.array_distinct(F.concat(F.array("number"), cut))))


def _level(ours: str, theirs: str, close: bool) -> Column:
    a, b = F.col(ours), F.col(theirs)
    level = F.when(a.isNull() | b.isNull(), MISSING).when(a == b, EQUAL)
    if close:
        level = level.when(F.levenshtein(a, b, 1) >= 0, CLOSE)
    return level.otherwise(DIFFERENT)


def candidate_pairs(records: DataFrame, customers: DataFrame, common: int = COMMON_NUMBER) -> DataFrame:
    """Pairs whose numbers are at most one error apart, with the comparison of each field as ``_0``, ``_1``, ...

    A spelling that more than ``common`` customers share also needs an equal last name, so that
    no number brings together all pairs of a large group.
    """
    ours = _spellings(records)
    theirs = _spellings(customers.select(*[F.col(c).alias(f"c_{c}" if c != "number" else c) for c in FIELDS], F.col("_key").alias("cst_id")))
    crowded = checkpointed(theirs.groupBy(F.col("_spelling").alias("_crowded")).count().where(F.col("count") > common).select("_crowded"))

    def keyed(df: DataFrame, name: str) -> DataFrame:
        marked = lookup_join(df, crowded, [F.col("_spelling")], [F.col("_crowded")])
        return marked.withColumn("_name", F.when(F.col("_crowded").isNull(), "").otherwise(F.col(name))).drop("_crowded")

    theirs = checkpointed(keyed(theirs, "c_last_name").withColumnsRenamed({"number": "c_number", "_spelling": "_s", "_name": "_n"}))
    met = lookup_join(keyed(ours, "last_name"), theirs, [F.col("_spelling"), F.col("_name")], [F.col("_s"), F.col("_n")], "inner")
    levels = [_level(c, f"c_{c}", c == "number" or c in NAMES).alias(f"_{i}") for i, c in enumerate(FIELDS)]
    return met.select(F.col("_key").alias("_record"), "cst_id", *levels).distinct()


def learn_weights(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[float, np.ndarray]:
    """The share of true pairs and, per field and level, how much likelier the level is among them.

    ``patterns`` holds a row of levels for each kind of pair, ``counts`` how many pairs are of it.
    """
    share = 0.05
    # Where to begin: true pairs mostly agree, others mostly don't.
    true = np.tile([1, 0.05, 0.15, 0.8], (patterns.shape[1], 1))
    other = np.tile([1, 0.8, 0.05, 0.15], (patterns.shape[1], 1))
    fields = np.arange(patterns.shape[1])
    for _ in range(rounds):
        odds = share / (1 - share) * (true / other)[fields, patterns].prod(axis=1)
        chance = odds / (1 + odds)
        share = float(np.clip((chance * counts).sum() / counts.sum(), 1e-9, 1 - 1e-9))
        for f in fields:
            for side, weight in ((true, chance * counts), (other, (1 - chance) * counts)):
                seen = np.bincount(patterns[:, f], weight, minlength=4)[1:] + 0.01
                side[f, 1:] = seen / seen.sum()
    return share, true / other


def match_customers(records: DataFrame, customers: DataFrame, least: float = LEAST_SCORE, common: int = COMMON_NUMBER) -> DataFrame:
    """The customer that each record describes: ``record_id``, ``cst_id`` and ``score``.

    ``records`` has ``record_id``, ``customers`` has ``cst_id``, and both have the columns of
    ``FIELDS``.  ``score`` is the chance that the best customer is the right one, against all
    others that the record could mean; below ``least`` both stay NULL.  A missing field speaks
    neither for nor against a match.  Customers that agree in every field count as one, the
    one with the smallest id; a record without a number finds none.
    """
    described = checkpointed(_described(records, "record_id"))
    pairs = checkpointed(candidate_pairs(described, _described(customers, "cst_id"), common))
    levels = [f"_{i}" for i in range(len(FIELDS))]
    seen = pairs.groupBy(*levels).count().collect()  # at most one row per combination of levels
    if seen:
        table = np.array([tuple(r) for r in seen], np.int64)
        share, weights = learn_weights(table[:, :-1], table[:, -1])
    else:
        share, weights = 0.5, np.ones((len(FIELDS), 4))
    odds = F.lit(share / (1 - share))
    for level, weight in zip(levels, weights):
        odds = odds * F.element_at(F.array(*[F.lit(float(w)) for w in weight]), F.col(level) + 1)
    best = pairs.withColumn("_odds", odds).groupBy("_record").agg(
        F.max(F.struct("_odds", (-F.col("cst_id")).alias("_last"))).alias("_best"), F.sum("_odds").alias("_all")
    )
    score = F.col("_best._odds") / (1 + F.col("_all"))
    found = checkpointed(best.select("_record", (-F.col("_best._last")).alias("cst_id"), score.alias("score")).where(F.col("score") >= least))
    # Records with the same description share its result.
    same = [F.nullif(fold_key(F.ltrim(F.col(c).cast("string"))), F.lit("")) for c in FIELDS]
    named = lookup_join(described, found, [F.col("_key")], [F.col("_record")], "inner")
    results = checkpointed(named.select(F.to_json(F.struct(*FIELDS)).alias("_of"), "cst_id", "score"))
    described_as = F.to_json(F.struct(*[e.alias(c) for e, c in zip(same, FIELDS)]))
    rows = records.select("record_id", described_as.alias("_is"))
    return lookup_join(rows, results, [F.col("_is")], [F.col("_of")]).select("record_id", "cst_id", "score")
