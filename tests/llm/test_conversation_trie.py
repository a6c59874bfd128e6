"""The conversation trie against a plain one, also where hardly anything fits in one task."""

import hashlib
import random

import numpy as np
import pytest

from strata.llm.conversation_trie import SlotTable, build_trie, turn_digests

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
SCHEMA = "conv_id long, turn int, role string, text string, place string, key int, size int"


def first(convs):
    """The smallest id; a missing one comes before all others."""
    return min(convs, key=lambda c: (c is not None, c or 0))


def plain_trie(rows, others=()):
    turns = {c: [] for c in others}
    for conv, turn, role, text in rows:
        turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    members = {}
    for conv, said in turns.items():
        path = tuple((role, text) for _, _, role, text in sorted(said))
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append((conv, len(path)))
    children = {}
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)
    sums = {}
    for path in sorted(members, key=len, reverse=True):
        below = [sums[child] for child in children.get(path, [])]
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        sums[path] = (sum(b[0] for b in below) or 1, own + sum(b[1] for b in below))
    out = []
    for path, convs in members.items():
        ends = sorted((c for c, n in convs if n == len(path)), key=lambda c: (c is not None, c or 0))
        text = ",".join("null" if c is None else str(c) for c in ends)
        parent = first([c for c, _ in members[path[:-1]]]) if path else None
        out.append((first([c for c, _ in convs]), len(path), parent, len(convs), len(children.get(path, [])),
                    *sums[path], hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up(seed, convs, words):
    """Made-up conversations that often begin alike."""
    draw = random.Random(seed)
    return [(c * 7 - 50, t, draw.choice(["user", "assistant"]), draw.choice(words))
            for c in range(convs) for t in range(draw.randrange(1, 9))]


ODD = [
    (1, 0, "user", "hi"), (1, 0, "user", "hi"), (2, None, None, None), (2, 1, "user", ""), (None, 0, "user", "hi"), (None, 1, "user", "hi"),
    (2**60 + 1, 0, "user", "hi"), (2**60 + 3, 0, "user", "hi"), (2**60 + 3, 1, "user", "ñ漢" * 40_000), (7, 1, "b", "x"), (7, 1, "a", "y"),
]
LONG = [(c, t, "user", "same") for c in (1, 2) for t in range(60 + c)]
COPIES = [(c, t, "user", str(t)) for c in range(1_200) for t in range(3)]


@pytest.mark.parametrize("rows,most", [
    (made_up(1, 300, ["a", "é", "long text"]), 1 << 18), (made_up(2, 300, ["a", "b"]), 12), (ODD, 1 << 18), (ODD, 2), (LONG, 5), (COPIES, 100),
])
def test_trie_equals_plain_one(spark, rows, most):
    frame = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA)
    found = build_trie(turn_digests(frame), most=most).select(*COLUMNS).collect()
    assert sorted((tuple(r) for r in found), key=str) == plain_trie(rows)


def test_conversations_without_turns_are_at_the_root(spark):
    rows = [(3, 0, "user", "hi")]
    turns = turn_digests(spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA))
    everyone = spark.createDataFrame([(3,), (9,), (1,)], "conv_id long")
    assert sorted((tuple(r) for r in build_trie(turns, everyone).collect()), key=str) == plain_trie(rows, [9, 1])


def test_no_conversations_have_no_trie(spark):
    assert build_trie(turn_digests(spark.createDataFrame([], SCHEMA))).count() == 0


def test_slots_are_minimal_and_strangers_are_found_out():
    draw = np.random.default_rng(3)
    high, low = draw.integers(-(2**63), 2**63, 5_000), draw.integers(0, 3, 5_000)
    table = SlotTable(high[:4_000], low[:4_000])
    assert sorted(table.find(high[:4_000], low[:4_000])) == list(range(4_000))
    assert set(table.find(high[4_000:], low[4_000:])) == {-1}
