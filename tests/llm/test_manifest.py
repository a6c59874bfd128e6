"""The corpus manifest against a plain hash tree."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from helpers import ODD_ROWS, documents
from strata.llm.manifest import build_manifest, document_digest, fold, siblings


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return sha(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def tree(digests):
    """The top of a tree, and for each leaf its siblings level by level."""
    proofs, members, level = [[] for _ in digests], [[i] for i in range(len(digests))], digests
    while len(level) > 1:
        for i, below in enumerate(members):
            run = level[i // 16 * 16 : i // 16 * 16 + 16]
            for j in below:
                proofs[j] += run[: i % 16] + run[i % 16 + 1 :]
        members = [sum(members[i : i + 16], []) for i in range(0, len(members), 16)]
        level = [sha(*level[i : i + 16]) for i in range(0, len(level), 16)]
    return level[0], proofs


def expected(rows):
    """(doc_id, leaf, subroot, root, siblings) of each (doc_id, text, source)."""
    sources = {}
    for doc_id, text, source in rows:
        sources.setdefault(source, []).append((doc_id, leaf(doc_id, source, None, None, text)))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    for leaves in sources.values():
        leaves.sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
    tops = {s: tree([d for _, d in leaves]) for s, leaves in sources.items()}
    root, above = tree([tops[s][0] for s in names])
    return sorted(
        (str(i), d, tops[s][0], root, "".join(proof + above[names.index(s)]))
        for s in names
        for (i, d), proof in zip(sources[s], tops[s][1])
    )


def found(manifest):
    rows = manifest.select("doc_id", "leaf", "subroot", "root", siblings(F.col("path")).alias("s")).collect()
    return sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.s) for r in rows)


SPREAD = [(i * 7919 - 40_000, f"text {i}", "hot" if i % 3 else f"s{i % 37}") for i in range(900)]
FAR = [(2**62 + i, "x", "a") for i in range(17)] + [(-(2**62), "y", "a"), (5, None, None), (2**60 + 1, "É", "ü")]


@pytest.mark.parametrize("rows", [
    SPREAD, FAR, [(1, "alone", "a")], [(r[0], r[1], r[2] if len(r) > 2 else "web") for r in ODD_ROWS],
])
def test_manifest_equals_plain_tree(spark, rows):
    manifest = build_manifest(documents(spark, rows))
    assert found(manifest) == expected(rows)
    assert manifest.where(fold(F.col("leaf"), F.col("path")) != F.col("root")).count() == 0


def test_empty_table_has_no_rows(spark):
    assert build_manifest(documents(spark, [])).count() == 0


def test_only_changed_texts_fail(spark):
    docs = documents(spark, SPREAD)
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, document_digest(docs, F.upper("text")))
    checked = build_manifest(docs, {"now": F.coalesce(changed, document_digest(docs))})
    failed = {r.doc_id for r in checked.where(fold(F.col("now"), F.col("path")) != F.col("root")).collect()}
    assert failed == {r[0] for r in SPREAD if zlib.crc32(str(r[0]).encode()) % 5 == 0}
