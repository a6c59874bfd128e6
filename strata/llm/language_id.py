"""Which language a text is written in, decided in two steps.

First the language's family is chosen, then the language within it, so that closely
related languages are told apart by what separates just them.  Both choices are duels:
a linear support vector machine for every pair of families, and for every pair of
languages of one family, over runs of two to four bytes.  The duels are fitted side by
side, each in a task of its own, on a bounded sample of texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.text import saved

#: Families of closely related languages; a language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "af", "sv", "da", "no", "nb", "nn", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bs", "bg", "mk"),
    "baltic": ("lt", "lv"),
    "finnic": ("fi", "et"),
    "turkic": ("tr", "az", "kk", "uz", "ky", "tk"),
    "indic": ("hi", "ur", "bn", "pa", "mr", "ne", "gu"),
    "malayic": ("id", "ms", "jv"),
}
#: The answer for a text without letters.
UNDETERMINED = "und"

_SLOTS = 1 << 14  # features are hashed to this many numbers
_PIECE = 1 << 18  # bytes of a text that are read at once


def gram_counts(text: str) -> np.ndarray:
    """How often each feature, a hashed run of two to four bytes, occurs in a lower-case text with a space at both ends."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)
    counts = np.zeros(_SLOTS)
    for start in range(0, len(data), _PIECE):
        piece = data[start : start + _PIECE + 3].astype(np.uint32)
        runs, first = [piece + np.uint32(1)], len(data[start : start + _PIECE])
        for shift in (1, 2, 3):
            runs.append(runs[-1][:-1] * np.uint32(257) + runs[0][shift:])
        grams = np.concatenate([run[:first] for run in runs[1:]])
        counts += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(18), minlength=_SLOTS)
    return counts


def fit_duel(features: Sequence[np.ndarray], shares: Sequence[np.ndarray], first: np.ndarray,
             cost: float = 10.0, passes: int = 30) -> tuple[np.ndarray, float]:
    """Weights and offset of a linear support vector machine: positive for ``first`` texts.

    ``features`` are the features of each text and ``shares`` the share each has of all.
    Minimises the squared hinge loss by dual coordinate descent; both sides weigh the
    same however many texts they have.
    """
    column, value = np.concatenate(features), np.concatenate(shares).astype(float)
    # Rare features count as much as frequent ones.
    scale = 1 / np.sqrt(np.bincount(column, value, _SLOTS) / len(features) + 1e-5)
    # The last weight is the offset.
    weights = np.zeros(_SLOTS + 1)
    rows = [(np.append(f, _SLOTS), np.append(s * scale[f], 1.0)) for f, s in zip(features, shares)]
    sign = np.where(first, 1.0, -1.0)
    sides = np.where(first, max(1, first.sum()), max(1, (~first).sum()))
    slack = sides / (cost * len(first))
    norm = np.array([v @ v for _, v in rows]) + slack
    support = np.zeros(len(rows))
    draw = np.random.default_rng(0)
    for _ in range(passes):
        for i in draw.permutation(len(rows)):
            at, x = rows[i]
            short = 1 - sign[i] * (x @ weights[at]) - slack[i] * support[i]
            step = max(short / norm[i], -support[i])
            if step:
                support[i] += step
                weights[at] += step * sign[i] * x
    return weights[:-1] * scale, float(weights[-1])


@dataclass(frozen=True)
class LanguageModel:
    """Families with their languages, and the duels between them.

    ``duels`` are pairs of names; row ``i`` of ``weights`` and entry ``i`` of ``offsets`` belong to duel ``i``.
    """

    families: dict[str, tuple[str, ...]]
    duels: tuple[tuple[str, str], ...]
    weights: np.ndarray
    offsets: np.ndarray

    def _winner(self, rivals: Sequence[str], chances: Mapping[tuple[str, str], float]) -> tuple[str, float]:
        """Who wins most duels, and its chance in the closest of them."""
        def record(name: str) -> list[float]:
            return [chances[name, r] if (name, r) in chances else 1 - chances[r, name] for r in rivals if r != name]

        best = max(rivals, key=lambda name: (sum(p > 0.5 for p in record(name)), sum(record(name))))
        return best, min(record(best), default=1.0)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a text and how sure it is, from 0 to 1."""
        if not self.families or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        counts = gram_counts(text)
        margins = np.clip(self.weights @ counts / counts.sum() + self.offsets, -15, 15)
        chances = dict(zip(self.duels, (1 / (1 + np.exp(-2 * margins))).tolist()))
        family, sure = self._winner(sorted(self.families), chances)
        language, surer = self._winner(self.families[family], chances)
        return language, sure * surer

    def column(self, text: Column) -> Column:
        """``predict`` as a column with the fields ``lang`` and ``score``."""
        shared = self

        @F.pandas_udf("lang string, score double")
        def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                yield pd.DataFrame([shared.predict(t) for t in texts], columns=["lang", "score"])

        return predicted(text)


def fit_languages(docs: DataFrame, per_language: int = 600, max_languages: int = 300,
                  families: Mapping[str, Sequence[str]] = FAMILIES) -> LanguageModel:
    """Learn to tell the languages of ``docs`` (``text`` and ``lang``) apart.

    Every language is learnt from at most ``per_language`` of its texts, those with the
    smallest hashes; a family's duels take as many from all of its languages together.  Beyond
    ``max_languages`` the rarest languages are not learnt.  Rows without a language or
    without a letter teach nothing.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select(
        F.col("lang").alias("_lang"), F.col("text").alias("_text"), F.xxhash64("doc_id", "text").alias("_draw")
    )
    rows = known.groupBy("_lang").count().orderBy(F.desc("count"), "_lang").limit(max_languages).collect()
    listed = {lang: name for name, members in families.items() for lang in members}
    grouped: dict[str, tuple[str, ...]] = {}
    for lang in sorted(r["_lang"] for r in rows):
        # The mark keeps names of families apart from languages.
        name = f"*{listed.get(lang, lang)}"
        grouped[name] = (*grouped.get(name, ()), lang)
    duels = tuple(pair for rivals in (sorted(grouped), *grouped.values()) for pair in combinations(rivals, 2))
    if not duels:
        return LanguageModel(grouped, (), np.zeros((0, _SLOTS)), np.zeros(0))
    family_of = {lang: name for name, members in grouped.items() for lang in members}

    # About twice the texts needed are drawn first, so that no task sorts a whole language.
    span = 1 << 30
    odds = F.create_map(*[F.lit(x) for r in rows for x in (r["_lang"], min(span, 2 * span * per_language // r["count"] + 1))])
    drawn = known.where(F.pmod("_draw", F.lit(span)) < F.element_at(odds, F.col("_lang")))
    order = Window.partitionBy("_lang").orderBy(F.pmod("_draw", F.lit(span)), "_draw")
    sample = drawn.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= per_language)

    def entries(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, text, n in zip(frame["_lang"], frame["_text"], frame["_n"]):
                counts = gram_counts(text)
                found = np.flatnonzero(counts).astype(np.int32)
                shares = (counts[found] / counts.sum()).astype(np.float32)
                family = family_of[lang]
                names = {lang, family} if n <= max(1, per_language // len(grouped[family])) else {lang}
                taken = [(i, a in names) for i, (a, b) in enumerate(duels) if a in names or b in names]
                yield pd.DataFrame({
                    "duel": [i for i, _ in taken], "first": [f for _, f in taken],
                    "features": [found] * len(taken), "shares": [shares] * len(taken),
                })

    def fitted(frame: pd.DataFrame) -> pd.DataFrame:
        weights, offset = fit_duel(frame["features"].tolist(), frame["shares"].tolist(), frame["first"].to_numpy(bool))
        return pd.DataFrame({"duel": frame["duel"][:1], "weights": [weights.tobytes()], "offset": offset})

    examples = saved(sample.select("_lang", "_text", "_n").mapInPandas(
        entries, "duel int, first boolean, features array<int>, shares array<float>"
    ))
    results = {r["duel"]: r for r in examples.groupBy("duel").applyInPandas(
        fitted, "duel int, weights binary, offset double"
    ).collect()}
    weights = np.zeros((len(duels), _SLOTS))
    for i in range(len(duels)):
        weights[i] = np.frombuffer(results[i]["weights"])
    return LanguageModel(grouped, duels, weights, np.array([results[i]["offset"] for i in range(len(duels))], float))


def identify_languages(docs: DataFrame) -> DataFrame:
    """The language of every document, learnt from part of them.

    Documents whose CRC-32 of the id, as text, is a multiple of 5 are held out of
    the fit, so that accuracy can be measured on them; a missing id is never held out.
    Columns: ``doc_id``, ``held_out``, ``lang_pred`` and ``score``.  A missing text and
    one without letters are ``und``, as is every text where no language could be learnt.
    Repeated rows keep their number.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), model.column(F.col("text").cast("string")).alias("_found"))
    return found.select("doc_id", "held_out", F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score"))
