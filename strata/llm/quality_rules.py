"""A ledger of quality rules: every rule is evaluated once, policies come later.

Each rule compares one measurement of a text with a bound.  The ledger keeps the
measurements and one bit per failed rule.  A policy is a named, versioned set of
rules; applying one, or asking what each of its rules removes alone, only reads
the bits and never the texts again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.text import WORD, let, words

# What is cut out of a text to count the rest.
_NO_SYMBOLS = r"[^#*$%&|<>]+"
_NO_CAPITALS = r"\P{Lu}+"
_NO_EXCLAMATIONS = r"[^!]+"


@dataclass(frozen=True)
class Rule:
    """A named rule: ``fails`` is true, by the measurements, where a text breaks it."""

    name: str
    fails: Callable[[], Column]


@dataclass(frozen=True)
class Policy:
    """A version of the rules that a kept document must meet."""

    version: str
    rules: tuple[str, ...]


#: The order fixes each rule's bit: add new rules at the end, never reuse a place.
RULES = (
    Rule("too_few_words", lambda: F.col("n_words") < 50),
    Rule("repeated_words", lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    Rule("many_symbols", lambda: 10 * F.col("n_symbols") > F.col("n_words")),
    Rule("repeated_lines", lambda: 100 * F.col("n_dup_lines") > 40 * F.col("n_lines")),
    Rule("many_capitals", lambda: 100 * F.col("n_capitals") > 30 * F.col("word_chars")),
    Rule("many_exclamations", lambda: 5 * F.col("n_exclamations") > F.col("n_words")),
    Rule("long_words", lambda: F.col("word_chars") > 15 * F.col("n_words")),
    Rule("short_words", lambda: F.col("word_chars") < 2 * F.col("n_words")),
)

BASE_POLICY = Policy("base", ("too_few_words", "repeated_words"))
WEB_POLICY = Policy("web-1", tuple(rule.name for rule in RULES))

MEASUREMENTS = (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_exclamations",
)


def _window_hashes(found: Column) -> Column:
    """A 64-bit hash of every three words in a row."""
    return F.transform(
        F.slice(found, 1, F.greatest(F.size(found) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(found, i + 1), F.get(found, i + 2)),
    )


# A text holds fewer words than this; the places of windows take so many low bits.
_PLACE_BITS = 30


def _sorted_windows(hashes: Column) -> Column:
    """The upper bits of each window's hash with its place in the lower ones, as sorted numbers."""
    upper = F.lit(-1 << _PLACE_BITS).cast("long")
    return F.sort_array(F.transform(hashes, lambda h, i: h.bitwiseAND(upper).bitwiseOR(i.cast("long"))))


def _repeated_words(hashes: Column, ordered: Column) -> Column:
    """How many words stand in a three-word window that the text holds twice or more.

    ``ordered`` has equal windows side by side, with a few others whose hashes only
    begin alike; these candidates are then compared by their whole hashes.
    """

    def alike(number: Column, other: Column) -> Column:
        return F.shiftright(number, _PLACE_BITS) == F.shiftright(other, _PLACE_BITS)

    def covered(windows: Column) -> Column:
        repeated = F.filter(
            windows,
            lambda w, i: (F.get(windows, i - 1)["hash"] == w["hash"]) | (F.get(windows, i + 1)["hash"] == w["hash"]),
        )
        places = F.sort_array(F.transform(repeated, lambda w: w["place"]))
        # Each window adds the words that the one before it has not covered.
        start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("words"))
        return F.aggregate(
            places,
            start,
            lambda so_far, place: F.struct(
                place.alias("last"), (so_far["words"] + F.least(F.lit(3), place - so_far["last"])).alias("words")
            ),
        )["words"]

    near = F.filter(ordered, lambda x, i: alike(x, F.get(ordered, i - 1)) | alike(x, F.get(ordered, i + 1)))
    places = F.transform(near, lambda x: x.bitwiseAND(F.lit((1 << _PLACE_BITS) - 1).cast("long")).cast("int"))
    windows = F.transform(places, lambda i: F.struct(F.get(hashes, i).alias("hash"), i.alias("place")))
    return let(F.sort_array(windows), covered)


def _count(text: Column, others: str) -> Column:
    """How many characters are left without those that the pattern matches."""
    return F.char_length(F.regexp_replace(text, others, ""))


def measure(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its key and all ``MEASUREMENTS``, each a ``long``.

    A missing text measures as an empty one, with zero in every column.  No row
    leaves its partition.
    """
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(WORD))
    arrays = docs.select(F.col(key), content.alias("_text"), words(F.col(text)).alias("_words"), lines.alias("_lines"))
    arrays = arrays.withColumn("_windows", _window_hashes(F.col("_words")))
    arrays = arrays.withColumn("_ordered", _sorted_windows(F.col("_windows")))
    measured = {
        "n_words": F.size("_words"),
        "word_chars": F.char_length(F.array_join("_words", "")),
        "n_symbols": _count(F.col("_text"), _NO_SYMBOLS),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": _repeated_words(F.col("_windows"), F.col("_ordered")),
        "n_capitals": _count(F.col("_text"), _NO_CAPITALS),
        "n_exclamations": _count(F.col("_text"), _NO_EXCLAMATIONS),
    }
    return arrays.select(key, *[measured[name].cast("long").alias(name) for name in MEASUREMENTS])


def rule_ledger(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """The measurements of every document and ``failed``, a ``long`` with one bit per broken rule."""
    if len(rules) > 63:
        raise ValueError("a ledger holds at most 63 rules")
    failed = F.lit(0).cast("long")
    for bit, rule in enumerate(rules):
        failed = failed + F.when(rule.fails(), F.lit(1 << bit).cast("long")).otherwise(F.lit(0).cast("long"))
    return measure(docs, key, text).withColumn("failed", failed)


def policy_bits(policy: Policy, rules: Sequence[Rule] = RULES) -> int:
    """The bits of the rules in a policy."""
    places = {rule.name: bit for bit, rule in enumerate(rules)}
    return sum(1 << places[name] for name in set(policy.rules))


def passes(policy: Policy, rules: Sequence[Rule] = RULES) -> Column:
    """True where a ledger row breaks no rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(policy_bits(policy, rules)).cast("long")) == 0


def ablate(ledger: DataFrame, policy: Policy, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it removes.

    Documents are first counted by their failure bits, so at most one row per
    combination of rules is looked at again.
    """
    mask = F.lit(policy_bits(policy, rules)).cast("long")
    counts = ledger.groupBy(F.col("failed").bitwiseAND(mask).alias("bits")).agg(F.count(F.lit(1)).alias("docs"))
    places = [
        F.struct(F.lit(rule.name).alias("rule"), F.lit(1 << bit).cast("long").alias("bit"))
        for bit, rule in enumerate(rules)
        if rule.name in policy.rules
    ]
    each = counts.select("bits", "docs", F.inline(F.array(*places)))
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("docs")).otherwise(0)).alias("failed_docs"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("docs")).otherwise(0)).alias("removed_by_it_alone"),
    )


def judge_documents(docs: DataFrame, policy: Policy = WEB_POLICY) -> DataFrame:
    """The ledger with ``base_failed`` (the base policy is broken) and ``kept`` (base and ``policy`` are met)."""
    ledger = rule_ledger(docs)
    return ledger.withColumns({"base_failed": ~passes(BASE_POLICY), "kept": passes(BASE_POLICY) & passes(policy)})
