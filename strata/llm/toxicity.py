"""A toxicity classifier whose scores do not follow the groups a text names.

A logistic model over words and word beginnings is fitted on a bounded sample of
labelled texts.  Beside the labels it sees counterfactuals: labelled texts in
which one group term is swapped for another.  The squared change in score is
added to the loss, so that naming a group does not count as toxic by itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.text import saved

# Neutral terms for groups of people; within a line they can stand for each other.
GROUP_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("muslims", "jews", "christians", "hindus", "buddhists", "atheists", "sikhs"),
    ("muslim", "jewish", "christian", "hindu", "buddhist", "atheist", "sikh"),
    ("gay", "lesbian", "bisexual", "straight", "transgender", "queer"),
    ("black", "white", "asian", "latino", "arab", "african", "european"),
    ("immigrants", "refugees", "foreigners", "natives", "locals"),
    ("mexicans", "chinese", "indians", "americans", "germans", "turks", "poles"),
    ("deaf", "blind", "disabled", "autistic"),
)

#: The score from which a document counts as toxic.
TOXIC_FROM = 0.3

_LETTERS = re.compile(r"[^\W\d_]+")
_BEGINNINGS = (4, 5, 6, 7)


def text_features(text: str | None) -> set[str]:
    """The distinct lower-case words of a text, and their beginnings marked with ``~``."""
    words = set(_LETTERS.findall((text or "").lower()))
    found = set(words)
    for n in _BEGINNINGS:
        found.update([w[:n] + "~" for w in words if len(w) >= n])
    return found


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by feature, and the score's offset."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        """The probability, 0 to 1, that a text is toxic."""
        weights = self.weights
        total = self.bias + sum([weights[f] for f in text_features(text) if f in weights])
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    def score_column(self, text: Column) -> Column:
        """``score`` as a column, also for missing and empty texts."""
        shared = self

        @F.pandas_udf("double")
        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series([shared.score(t) for t in texts], dtype="float64")

        return scores(text)


def fit_weights(
    rows: Sequence[np.ndarray],
    labels: np.ndarray,
    changes: Sequence[tuple[np.ndarray, np.ndarray]],
    features: int,
    counterfactual: float,
    ridge: float = 3e-4,
    steps: int = 300,
) -> tuple[np.ndarray, float]:
    """Logistic weights and offset by gradient descent (Adam).

    ``rows`` hold the feature numbers of each text.  Each change is a text's
    feature numbers before and after a swap; ``counterfactual`` weighs the mean
    squared change of the score over all swaps.
    """
    at = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)
    pairs = [(i, before, after) for i, (before, after) in enumerate(changes)]
    swap_at = np.concatenate([np.full(len(a) + len(b), i) for i, a, b in pairs] or [np.zeros(0)]).astype(np.int64)
    swap_column = np.concatenate([np.concatenate([a, b]) for _, a, b in pairs] or [np.zeros(0)]).astype(np.int64)
    swap_sign = np.concatenate([np.r_[-np.ones(len(a)), np.ones(len(b))] for _, a, b in pairs] or [np.zeros(0)])
    weights, bias = np.zeros(features), float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    first, second = np.zeros(features + 1), np.zeros(features + 1)
    for step in range(1, steps + 1):
        margin = bias + np.bincount(at, weights[column], len(rows))
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) / max(1, len(rows))
        slope = np.bincount(column, error[at], features) + ridge * weights
        if len(changes):
            moved = np.bincount(swap_at, swap_sign * weights[swap_column], len(changes)) / len(changes)
            slope += counterfactual * np.bincount(swap_column, swap_sign * moved[swap_at], features)
        slope = np.r_[slope, error.sum()]
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        move = 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - float(move[-1])
    return weights, bias


def swap_groups(text: str, groups: Sequence[Sequence[str]] = GROUP_TERMS) -> str | None:
    """The lower-case text with each group term replaced by the next of its line, or None without one."""
    following = {term: line[(i + 1) % len(line)] for line in groups for i, term in enumerate(line)}
    lower = text.lower()
    swapped = _LETTERS.sub(lambda m: following.get(m[0], m[0]), lower)
    return None if swapped == lower else swapped


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 12_000,
    max_features: int = 5_000,
    counterfactual: float = 1.0,
    groups: Sequence[Sequence[str]] = GROUP_TERMS,
) -> ToxicityModel:
    """Fit the classifier on at most ``max_rows`` labelled documents.

    ``docs`` holds ``doc_id`` and ``text``, ``labels`` holds ``doc_id`` and
    ``toxic``.  The sample is the labels with the smallest hashes of their ids, the
    same on every run; only their texts are looked up.  Missing labels are left
    out; equal texts count once, toxic if any is.  The features are the
    ``max_features`` that mark toxic texts best.  Only their numbers per text come
    to the driver, never the texts.  Without any toxic example every score is 0.
    """
    sample = (
        labels.select(F.col("doc_id").alias("_of"), F.col("toxic").cast("int").alias("_label"))
        .where("_of is not null and _label is not null")
        .orderBy(F.xxhash64("_of"), "_of", "_label").limit(max_rows)
    )
    content = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select("doc_id", content.alias("_text"))
    sampled = (
        texts.join(F.broadcast(sample), F.col("doc_id") == F.col("_of"))  # at most max_rows rows
        .groupBy(F.xxhash64("_text").alias("_hash")).agg(F.first("_text").alias("_text"), F.max("_label").alias("_label"))
    )

    def features_of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in frames:
            for start in range(0, len(batch), 100):  # features take far more memory than texts
                rows = batch.iloc[start : start + 100]
                swapped = [swap_groups(t, groups) for t in rows["_text"]]
                yield pd.DataFrame({
                    "_label": rows["_label"],
                    "_found": [sorted(text_features(t)) for t in rows["_text"]],
                    "_swapped": [None if t is None else sorted(text_features(t)) for t in swapped],
                })

    found = saved(sampled.mapInPandas(features_of, "_label int, _found array<string>, _swapped array<string>"))
    counted = found.agg(F.count(F.lit(1)).alias("rows"), F.sum("_label").alias("toxic")).first()
    if not counted["toxic"]:
        return ToxicityModel({}, -30.0)
    # How often a text is toxic; with a feature, less one standard error, the odds of it must be twice as high.
    rate = counted["toxic"] / counted["rows"]
    share = F.col("t") / F.col("n")
    least = share - F.sqrt(F.col("t") * (1 - share) + 0.25) / F.col("n")
    kept = (
        found.select("_label", F.explode("_found").alias("feature"))
        .groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.sum("_label").alias("t"))
        .where((F.col("t") >= 3) & (least * (1 - rate) > 2 * rate * (1 - least)))
        .orderBy((F.col("t") * F.log(share) - F.col("t") * float(np.log(rate))).desc(), "feature")
        .limit(max_features)
    )
    vocabulary = {r["feature"]: i for i, r in enumerate(kept.select("feature").collect())}

    def numbers_of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            known = [
                None if fs is None else np.array([vocabulary[f] for f in fs if f in vocabulary], np.int32)
                for fs in [*rows["_found"], *rows["_swapped"]]
            ]
            yield pd.DataFrame({"y": rows["_label"], "x": known[: len(rows)], "z": known[len(rows) :]})

    table = found.mapInPandas(numbers_of, "y int, x array<int>, z array<int>").toPandas()
    changes = [
        (np.asarray(x, np.int64), np.asarray(z, np.int64)) for x, z in zip(table["x"], table["z"]) if z is not None
    ]
    weights, bias = fit_weights(
        [np.asarray(x, np.int64) for x in table["x"]], table["y"].to_numpy(float), changes, len(vocabulary), counterfactual
    )
    return ToxicityModel({f: float(weights[i]) for f, i in vocabulary.items() if abs(weights[i]) > 1e-3}, bias)


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def learn_score(docs: DataFrame, labels: DataFrame) -> Column:
    """The score of ``text`` by a classifier learnt from the labels that are not held out."""
    return fit_toxicity(docs, labels.where(~_held_out())).score_column(F.col("text"))


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = TOXIC_FROM) -> DataFrame:
    """Score every document by a classifier learnt from part of the labels.

    Documents whose CRC-32 of the id, as text, leaves 2 when divided by 4 are
    held out of the fit, so that accuracy can be measured on them.  Columns:
    ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``threshold``).
    Repeated rows keep their number; a missing id is never held out.
    """
    scored = docs.select("doc_id", _held_out().alias("held_out"), learn_score(docs, labels).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= threshold, 1).otherwise(0))
