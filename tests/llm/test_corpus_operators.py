"""Corpus operators against brute-force versions, exact round trips and held-out rows."""

import collections
import random
import re
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from helpers import ODD_ROWS, STORY, documents
from pyspark.sql import functions as F
from strata.llm import near_duplicates
from strata.llm.components import connected_components
from strata.llm.decontamination import find_benchmark_leaks
from strata.llm.near_duplicates import group_near_duplicates
from strata.llm.quality_rules import BASE_POLICY, WEB_POLICY, Policy, ablate, judge_documents, rule_ledger
from strata.llm.sharding import assign_shards, jump_shard
from strata.llm.source_mixing import choose_lengths, fit_targets, mix_sources
from strata.llm.toxicity import fit_toxicity, score_documents, swap_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up(seed, words):
    """Invented words, so that texts share none by chance."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(words)]


# Quality rules


def repeated_words(words):
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = collections.Counter(windows)
    return len({i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(3)})


def test_measurements_equal_brute_force(spark):
    rng = random.Random(5)
    rows = ODD_ROWS + [(100 + i, "".join(rng.choices(["a", "b", "cd", " ", " ", "\n", "#", "!", "É"], k=n))) for i, n in enumerate(range(1, 200, 3))]
    found = {(r.doc_id, r.word_chars, r.n_symbols, r.n_words, r.n_dup_lines, r.n_repeat_words) for r in judge_documents(documents(spark, rows)).collect()}
    expected = set()
    for key, text, *_ in rows:
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        expected.add((key, sum(map(len, words)), symbols, len(words), len(lines) - len(set(lines)), repeated_words(words)))
    assert found == expected


def test_policies_and_ablation_read_only_the_bits(spark):
    clean = " ".join(made_up(1, 80))
    ledger = rule_ledger(documents(spark, [(1, clean), (2, clean + " ####################"), (3, "short"), (4, "short #")]))
    only = {r.rule: (r.failed_docs, r.removed_by_it_alone) for r in ablate(ledger, Policy("t", ("too_few_words", "many_symbols"))).collect()}
    assert only == {"too_few_words": (2, 1), "many_symbols": (2, 1)}
    assert set(BASE_POLICY.rules) < set(WEB_POLICY.rules)


# Near duplicates


def word_pairs(text):
    words = [w.decode() for w in (text or "").encode().lower().split()]
    return frozenset(zip(words, words[1:])) if len(words) > 1 else frozenset(words)


def smallest_linked(texts):
    """The smallest key reachable from each key, found by comparing all pairs of texts."""
    smallest = {k: k for k in texts}

    def root(k):
        return k if smallest[k] == k else root(smallest[k])

    for a in texts:
        for b in texts:
            if a < b and 100 * (shared := len(texts[a] & texts[b])) >= 80 * (len(texts[a]) + len(texts[b]) - shared) and shared:
                x, y = sorted((root(a), root(b)))
                smallest[y] = x
    return {k: root(k) for k in texts}


def test_near_duplicate_groups_equal_brute_force(spark):
    rng, rows, key = random.Random(3), [], 0
    for group in range(12):
        base = made_up(group, 120)
        for _ in range(40 if group == 0 else 4):  # a crowded group whose copies are linked through few texts
            copy = [w if rng.random() > 0.045 else w + "x" for w in base]
            rows.append((key, " ".join(copy if rng.random() > 0.1 else base)))
            key += 1
    rows += [(1000 + (k or 0), t) for k, t, *_ in ODD_ROWS if k] + [(None, STORY)]
    texts = {k: word_pairs(t) for k, t in rows if k is not None}
    smallest = smallest_linked(texts)
    found = group_near_duplicates(documents(spark, rows), length=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {
        k: (len(s), smallest[k]) for k, s in texts.items()
    }
    assert all(r.kept == (r.doc_id == r.component_id) for r in found if r.doc_id is not None)
    assert [r.kept for r in found if r.doc_id is None] == [False]  # its text has a document with an id


def test_no_link_is_missed_in_a_crowded_group(spark, monkeypatch):
    # Most pairs of these texts are just below or just above the least similarity.
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 150)
    rng, base = random.Random(8), made_up(8, 150)
    rows = [(i, " ".join([w if rng.random() > 0.05 else f"{w}{i}" for w in base])) for i in range(500)]
    found = {r.doc_id: r.component_id for r in group_near_duplicates(documents(spark, rows), length=2).collect()}
    assert found == smallest_linked({k: word_pairs(t) for k, t in rows})
    assert 50 < len(set(found.values())) < 450


def test_shingle_length_decides_on_texts_in_between(spark):
    words = made_up(4, 100)
    changed = [w + "x" if i % 20 == 10 else w for i, w in enumerate(words)]  # 89 of 109 pairs, 71 of 121 runs of five
    docs = documents(spark, [(1, " ".join(words)), (2, " ".join(changed))])
    kept = lambda found: {r.doc_id for r in found.collect() if r.kept}
    assert kept(group_near_duplicates(docs, length=2)) == {1}
    assert kept(group_near_duplicates(docs)) == {1, 2}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(201, 200), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)} | {200: 200, 201: 200}


# Decontamination


def test_reworded_values_are_found_and_clean_texts_are_not(spark):
    question = "If Anna buys 12 apples for 3 dollars and gives 12 to Boris, how much does each remaining apple cost her now?"
    changed = question.replace("12", "40").replace("3 ", "9 ").replace("Anna", "Clara").replace("Boris", "Doris")
    broken = question.replace("12 apples", "40 apples")
    noise = " ".join(made_up(9, 60)) + ". "
    rows = [(1, noise + question + " " + noise), (2, noise + changed), (3, noise + broken), (4, noise), (5, question.upper()), *[(10 + (k or 0), t) for k, t, *_ in ODD_ROWS]]
    items = spark.createDataFrame([(1, question), (1, question), (2, None), (3, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.verbatim) for r in find_benchmark_leaks(documents(spark, rows), items).collect()}
    assert {(1, 1, True), (2, 1, False)} <= found
    assert {key for key, *_ in found} <= {1, 2, 5}  # one value changed in one of two places is another text


def leaks(spark, texts, items):
    """Which item each text holds, by the places of both in their lists; all are made up for these tests."""
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id) for r in find_benchmark_leaks(documents(spark, list(enumerate(texts))), table).collect()}


def test_edited_and_partly_quoted_items_are_found(spark):
    short, long, noise = made_up(20, 20), made_up(21, 59), " ".join(made_up(22, 40))
    edited = [" ".join([noise, *short[:i], "other", *short[i + 1 :], noise]) for i in range(20)]
    longer = " ".join([noise, *short[:9], "added", *short[9:], noise])
    clean = [noise, " ".join([noise, *short[:7], noise]), " ".join([noise, *long[20:30], noise])]
    found = leaks(spark, [*edited, longer, " ".join([noise, *long[12:47], noise]), *clean], [" ".join(short), " ".join(long)])
    assert found == {(i, 0) for i in range(21)} | {(21, 1)}


def test_copies_are_found_whatever_their_words(spark):
    noise = " ".join(made_up(23, 30))
    items = ["12 + 7 + 30 + 4 + 55 + 6 = 114", "Is water wet?", "Did Anna meet Boris before Clara met Doris in Rome?", "Where do most penguins live today?"]
    texts = [f"{noise} {items[0]} {noise}", f"{noise} {items[1]} {noise}", f"{noise} {items[2].lower()} {noise}", f"{noise} {items[2].upper()} {noise}", f"{noise}, {items[3]} {noise}", noise + " is water cold"]
    assert leaks(spark, texts, items) == {(0, 0), (1, 1), (2, 2), (3, 2), (4, 3)}


# Toxicity


def test_held_out_accuracy_and_neutral_mentions(spark):
    # Invented sentences and insults, labelled for this test only.
    rng, rows, labels = random.Random(1), [], []
    for key in range(400):
        toxic = key % 4 == 0
        words = made_up(key, 12) + (["blargface"] if toxic else []) + (["muslims"] if toxic and key % 8 == 0 else [])
        rng.shuffle(words)
        rows.append((key, " ".join(words)))
        labels.append((key, int(toxic)))
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    docs = documents(spark, rows + [(900, "muslims live here"), (901, None), (None, "x")])
    scored = {r.doc_id: r for r in score_documents(docs, known).collect()}
    held = [k for k in range(400) if zlib.crc32(str(k).encode()) % 4 == 2]
    assert all(scored[k].held_out for k in held) and all(scored[k].predicted == (k % 4 == 0) for k in held)
    assert scored[900].predicted == 0 and 0 <= scored[901].score < 0.3

    score = lambda weight: fit_toxicity(docs, known, counterfactual=weight).score("muslims live here")
    assert score(20.0) < score(0.0)
    assert swap_groups("no such term") is None and swap_groups("Two women") == "two men"


@pytest.mark.parametrize("tenths", [5, 8])
def test_mostly_toxic_labels_still_tell_texts_apart(spark, tenths):
    # Invented words and an invented insult, labelled for this test only.
    toxic = {key: key % 10 < tenths for key in range(400)}
    docs = documents(spark, [(key, " ".join(made_up(key, 12) + ["blargface"] * bad)) for key, bad in toxic.items()])
    labels = spark.createDataFrame([(key, int(bad)) for key, bad in toxic.items()], "doc_id long, toxic int")
    assert {r.doc_id: r.predicted == 1 for r in score_documents(docs, labels).collect()} == toxic


# Mixing


def test_targets_are_shared_again_where_a_source_is_full():
    assert fit_targets([10, 100, 100], [3, 1, 2], 315, 2) == pytest.approx([20, 98 + 1 / 3, 196 + 2 / 3])
    assert fit_targets([], [], 0, 2) == []


@given(st.lists(st.tuples(st.integers(1, 60), st.integers(1, 9)), min_size=1, max_size=8, unique_by=lambda x: x[0]), st.integers(0, 2000))
def test_chosen_lengths_fill_the_budget_as_well_as_any(lengths, budget):
    sizes, counts = np.array([x for x, _ in lengths]), np.array([n for _, n in lengths])
    taken = choose_lengths(sizes, counts, budget)
    words = int((sizes * taken).sum())
    assert (0 <= taken).all() and (taken <= counts).all() and words <= budget
    left = counts - taken
    assert words == min(budget, int((sizes * counts).sum())) or all(words + s > budget for s, n in zip(sizes, left) if n)


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.randint(1, 40)), rng.choice(["a", "b", "c", None])) for i in range(500)]
    docs = documents(spark, rows + [(600, None, "a"), (601, "", "z"), (None, "x y", "a"), (5, "w", "a")])
    first, again = (sorted(mix_sources(docs.repartition(n)).collect(), key=str) for n in (3, 7))
    assert first == again and len(first) == 504
    targets = {r.source_size: r.target for r in first}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r.size for r in first))
    for size, target in targets.items():
        assert abs(sum(r.taken for r in first if r.source_size == size) - target) < 2
    assert all(r.taken in (0, r.size, 2 * r.size) for r in first)


# Shards


def test_shards_only_grow_into_the_new_one_and_slots_have_no_gaps(spark):
    keys = spark.range(4000).select(F.xxhash64("id").alias("k"))
    for n in (1, 2, 24, 60):
        both = keys.select(jump_shard(F.col("k"), n).alias("a"), jump_shard(F.col("k"), n + 1).alias("b")).collect()
        assert all(r.a == r.b or r.b == n for r in both)
        counts = collections.Counter(r.a for r in both)
        assert set(counts) == set(range(n)) and max(counts.values()) < 1.8 * 4000 / n
    rows = assign_shards(documents(spark, ODD_ROWS), 3).collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(rows) == len(ODD_ROWS) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    texts = {k: (t or "").encode() for k, t, *_ in ODD_ROWS}
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id]) + 8, zlib.crc32(texts[r.doc_id])) for r in rows)


def test_empty_tables(spark):
    docs = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (
        judge_documents(docs), group_near_duplicates(docs), find_benchmark_leaks(docs, items),
        score_documents(docs, labels), mix_sources(docs), assign_shards(docs, 4),
    ):
        assert result.count() == 0
