"""Find benchmark questions in documents, also with changed numbers and names.

Texts are reduced to templates: numbers, names and units become typed
placeholders.  Windows of five template words are hashed and joined with those of
the benchmark.  A match counts only if its slots are filled consistently: where
the question repeats a value, so must the document.  Windows of the plain
lower-cased words are a second key, so that a copy is also found where numbers and
names fill the text or capitals were changed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.text import exact_id, map_keyed, saved
from strata.operators.joins import lookup_join

WINDOW = 5
# Words in a row of an item that count as a quotation, and the least that do in a short item.
QUOTED = 13
QUOTED_SHORT = 8
UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons ounce ounces pound pounds "
    "ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks "
    "month months year years percent degree degrees dollar dollars cent cents euro euros".split()
)

_NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*%?")
_EDGES = re.compile(r"^\W+|\W+$")
_HASH = np.uint64(0x9E3779B97F4A7C15)
# Flags below each word's hash.
_CAPITAL, _STOP, _NUMERIC, _UNIT = (np.uint64(1 << i) for i in range(4))
_NAME_CODE, _NUMBER_CODE, _UNIT_CODE = (np.uint64(xxhash.xxh3_64_intdigest(k) & ~15) for k in ("<name>", "<number>", "<unit>"))
# Windows of documents are looked up in a table of so many bits before the join.
_TABLE_BITS = 22
_WORDS_KNOWN = 200_000


class _Codes(dict):
    """The hash and flags of each word, computed when first seen."""

    def __missing__(self, word: str) -> int:
        bare = _EDGES.sub("", word)
        code = xxhash.xxh3_64_intdigest(bare.lower()) & ~15 if bare else 0
        code |= int(_CAPITAL) * (bare[:1].isupper() and bare[1:2].islower()) | int(_STOP) * (word[-1] in ".!?:")
        code |= int(_NUMERIC) * bool(_NUMBER.fullmatch(bare)) | int(_UNIT) * (bare.lower() in UNITS)
        self[word] = code
        return code


# The words that a task has seen.
_CODES = _Codes()


def template(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """A text's template: hash per word with placeholders, without them, where those stand, and the words.

    A capitalised word is a name unless a sentence or line starts with it or all of it
    is in capitals.  A unit counts as one after a number.  Marks without letters or
    digits are left out.
    """
    if len(_CODES) > _WORDS_KNOWN:
        _CODES.clear()
    words = (text or "").replace("\n", ". ").split()
    found = np.fromiter(map(_CODES.__getitem__, words), np.uint64, len(words))
    flag = lambda f: (found & f) != 0
    stops, numbers = flag(_STOP), flag(_NUMERIC)
    names = flag(_CAPITAL) & ~np.r_[True, stops[:-1]][: len(found)]
    units = flag(_UNIT) & np.r_[False, numbers[:-1]][: len(found)]
    plain = found & ~np.uint64(15)
    hashes = plain.copy()
    hashes[names], hashes[units], hashes[numbers] = _NAME_CODE, _UNIT_CODE, _NUMBER_CODE
    real = plain != 0
    kept = [words[i] for i in np.flatnonzero(real)] if not real.all() else words
    return hashes[real], plain[real], (names | units | numbers)[real], kept


def _windows(hashes: np.ndarray, width: int = WINDOW) -> np.ndarray:
    """One hash for every ``width`` words in a row."""
    n = max(0, len(hashes) - width + 1)
    total = np.full(n, WINDOW - width, np.uint64)
    for i in range(width):
        total = (total ^ hashes[i : i + n]) * _HASH
        total ^= total >> np.uint64(31)
    return total


def _matches(frames: Iterator[pd.DataFrame], table: np.ndarray | None, short: Sequence[int]) -> Iterator[pd.DataFrame]:
    """The windows of each text that may be in the table, with their slots' values.

    Without a table, a text shorter than a window is one window.  With one, windows
    of the ``short`` widths are looked up too; a single word only where it is the text.
    """
    for rows in frames:
        out = []
        for key, text in zip(rows["_key"], rows["_text"]):
            hashes, plain, slots, words = template(text)
            n = len(words)

            def hits(windows: np.ndarray) -> np.ndarray:
                return np.arange(len(windows)) if table is None else np.flatnonzero(table[windows >> np.uint64(64 - _TABLE_BITS)])

            windows, exact = _windows(hashes), _windows(plain)
            for at in hits(windows):
                held = slots[at : at + WINDOW]
                if held.sum() > WINDOW - 2:  # hardly more than placeholders
                    continue
                filled = [_EDGES.sub("", words[i]).lower() for i in range(at, at + WINDOW) if slots[i]]
                out.append((key, int(windows[at].astype(np.int64)), int(at), WINDOW, True, n, filled))
            for at in hits(exact):
                if exact[at] != windows[at]:  # else the template says the same
                    out.append((key, int(exact[at].astype(np.int64)), int(at), WINDOW, False, n, []))
            for width in short if table is not None else [n] if 0 < n < WINDOW else []:
                if width > 1 or n == 1:
                    exact = _windows(plain, width)
                    out += [(key, int(exact[at].astype(np.int64)), int(at), width, False, n, []) for at in hits(exact)]
        yield pd.DataFrame(out, columns=["_key", "_window", "_at", "_width", "_template", "_words", "_filled"])


def template_windows(
    texts: DataFrame, key: str, text: str, table: np.ndarray | None = None, short: Sequence[int] = ()
) -> DataFrame:
    """The windows of every text, or those in the table.

    Columns: ``_key``, ``_window`` (hash), ``_at`` (first word), ``_width``,
    ``_template`` (false for plain words), ``_words`` (of the text) and ``_filled``.
    """
    packed = None if table is None else np.packbits(table)

    def found(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        try:
            yield from _matches(frames, None if packed is None else np.unpackbits(packed).view(bool), short)
        finally:
            _CODES.clear()

    narrow = texts.select(F.col(key).alias("_key"), F.col(text).cast("string").alias("_text"))
    return map_keyed(
        narrow, "_key", found, "_window long, _at int, _width int, _template boolean, _words int, _filled array<string>"
    )


def _covered(places: Column) -> Column:
    """How many words windows cover, given structs of ``_place`` and ``_width``."""
    each = F.transform(places, lambda p: F.sequence(p["_place"], p["_place"] + p["_width"] - 1))
    return F.size(F.array_distinct(F.flatten(each)))


def find_benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, share: float = 0.8, key: str = "doc_id", item: str = "item_id", text: str = "text"
) -> DataFrame:
    """One row per document and benchmark item that it holds or quotes at length.

    An item is held with at least ``share`` of its windows, or of its words if these
    are eight or more, so one changed word costs little.  It is quoted with 13 of its
    words, values included, at their distances in the item; in an item of under 18
    words all but five are enough, but no fewer than eight.

    Columns: the two keys, ``matched_windows``, ``item_windows`` and ``verbatim``
    (no slot was filled anew).  Missing and empty texts match nothing.  Items of two
    to four words are found as they stand, those of one word only as a whole text.
    Repeated rows give one result.

    A document's windows are first looked up in a bit table of the benchmark's, so
    only likely matches are joined; the join decides.
    """
    items = benchmark.select(exact_id(F.col(item)).alias("_item"), F.col(text).cast("string").alias("_text")).distinct()
    items = items.withColumn("_version", F.struct("_item", F.xxhash64("_text").alias("_hash")))
    known = saved(
        template_windows(items, "_version", "_text").select(
            F.col("_key").alias("_version"), F.col("_window").alias("_of"), F.col("_at").alias("_place"),
            F.col("_width").alias("_wide"), F.col("_template").alias("_typed"), F.col("_words").alias("_long"), F.col("_filled").alias("_asked"),
        )
    )
    sizes = known.groupBy(F.col("_version").alias("_sized")).agg(
        F.countDistinct("_place").alias("item_windows"), F.sum(F.col("_typed").cast("int")).alias("_item_templates"),
        F.max("_long").alias("_item_words"),
    )
    table = np.zeros(1 << _TABLE_BITS, bool)
    # At most one number for each place in the table.
    places = known.select(F.shiftrightunsigned("_of", 64 - _TABLE_BITS).alias("place")).distinct()
    table[places.toPandas()["place"].to_numpy(np.int64)] = True
    short = [r["_wide"] for r in known.where(F.col("_wide") < WINDOW).select("_wide").distinct().collect()]  # four at most

    hits = template_windows(docs, key, text, table, short).drop("_words")
    joined = lookup_join(hits, known, [F.col("_window")], [F.col("_of")], "inner")
    # One occurrence of an item in a document keeps the same distance between their words.
    runs = joined.groupBy("_key", "_version", "_long", (F.col("_at") - F.col("_place")).alias("_shift")).agg(
        F.collect_set(F.struct("_place", "_width", (F.col("_typed") & F.col("_template")).alias("_template"))).alias("_places"),
        F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("_asked", "_filled")))).alias("_slots"),
    )
    asked = F.array_distinct(F.transform("_slots", lambda s: s["_asked"]))
    changed = F.exists("_slots", lambda s: s["_asked"] != s["_filled"])
    consistent = runs.where(F.size(asked) == F.size("_slots"))
    enough = F.least(F.lit(QUOTED), F.greatest(F.lit(QUOTED_SHORT), F.col("_long") - WINDOW))
    covered = (
        consistent.select(
            "_key", "_version", changed.alias("_changed"), (~changed & (_covered(F.col("_places")) >= enough)).alias("_quoted"),
            F.inline("_places"),
        )
        .groupBy("_key", "_version", "_place", "_width")
        .agg(F.min("_changed").alias("_changed"), F.max("_quoted").alias("_quoted"), F.max("_template").alias("_template"))
        .groupBy("_key", "_version").agg(
            F.count(F.lit(1)).alias("matched_windows"), (~F.max("_changed")).alias("verbatim"), F.max("_quoted").alias("_quoted"),
            F.sum(F.col("_template").cast("int")).alias("_templates"),
            _covered(F.collect_list(F.struct("_place", "_width"))).alias("_covered"),
        )
    )
    sized = lookup_join(covered, sizes, [F.col("_version")], [F.col("_sized")], "inner")
    held = (
        (F.col("matched_windows") >= share * F.col("item_windows"))
        | (F.col("_item_templates") > 0) & (F.col("_templates") >= share * F.col("_item_templates"))
        | (F.col("_covered") >= QUOTED_SHORT) & (F.col("_covered") >= share * F.col("_item_words"))
    )
    return (
        sized.where(held | F.col("_quoted"))
        .groupBy(F.col("_key").alias(key), F.col("_version._item").cast(benchmark.schema[item].dataType).alias(item))
        .agg(*[F.max(c).alias(c) for c in ("matched_windows", "item_windows", "verbatim")])
    )
