"""A Merkle manifest of a corpus: a hash for every document, source and the whole, with proofs.

The leaves of a source stand in the order of their ids.  Their places come from
bitmaps, not from a sort: the ids of a source set bits in 64-bit words, of which only
those in use are stored; a directory of bit counts tells how many ids come before each
word, and counting the lower bits of its own word gives a document's place.  Sixteen
neighbours then meet by their place, a level at a time, and hash to their parent.
No task holds more than one run of neighbours or one block of the directory at once,
however large a source is.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.text import saved
from strata.operators.keys import with_surrogate_key

# Neighbours that hash to one parent, as a power of two.
RUN_BITS = 4
# Words of a source in one block of the directory, as a power of two.
_BLOCK_BITS = 12
_PATH = "array<struct<left string, right string>>"


def document_digest(docs: DataFrame, text: Column | None = None) -> Column:
    """The SHA-256 of a document's fields, each with its length before it; ``-`` stands for a missing one."""
    parts = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")] + [F.col("text") if text is None else text]
    fields = [c.cast("string") for c in parts]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in fields
    ]), 256)


def _with_starts(counts: DataFrame, low: int, high: int) -> DataFrame:
    """Add ``start``, the bits of a tree before each word, and ``total``, all of its bits.

    Words between ``low`` and ``high`` are summed within blocks, blocks within larger blocks.
    """
    block = F.shiftright("word", _BLOCK_BITS)
    alone = high - low < 1 << _BLOCK_BITS
    whole = Window.partitionBy("tree") if alone else Window.partitionBy("tree", block)
    before = whole.orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    inner = counts.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))
    if alone:
        return inner.withColumn("total", F.sum("n").over(whole))
    blocks = counts.groupBy("tree", block.alias("word")).agg(F.sum("n").alias("n"))
    outer = _with_starts(blocks, low >> _BLOCK_BITS, high >> _BLOCK_BITS).select(
        "tree", F.col("word").alias("_block"), F.col("start").alias("_before"), "total"
    )
    return inner.withColumn("_block", block).join(outer, ["tree", "_block"]).withColumn(
        "start", F.col("start") + F.col("_before")
    ).drop("_block", "_before")


def _bitmap(leaves: DataFrame) -> DataFrame:
    """The words in use of each tree, with their bits and the number of rows that set them."""
    return saved(leaves.groupBy("tree", F.shiftright("_id", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, int(_id & 63)))").alias("bits"), F.count(F.lit(1)).alias("rows")
    ))


def placed(leaves: DataFrame) -> DataFrame:
    """Add each leaf's ``place`` in its ``tree``, from 0 in order of ``_id``, and the tree's ``total`` of leaves.

    Where ids are missing or repeat, all rows first get new ones in the order of the old
    ones, missing ones first and equal ones by ``digest``, so that every row has its own bit.
    """
    words = _bitmap(leaves)
    size = "sum(rows) as rows, sum(bit_count(bits)) as bits, min(word) as low, max(word) as high"
    found = words.selectExpr(*size.split(", ")).first()
    if found["rows"] != found["bits"]:
        order = [F.col("_id").asc_nulls_first(), F.col("digest").asc()]
        leaves = saved(with_surrogate_key(leaves, order, "_new").drop("_id").withColumnRenamed("_new", "_id"))
        words = _bitmap(leaves)
        found = words.selectExpr(*size.split(", ")).first()
    counts = words.select("tree", "word", "bits", F.bit_count("bits").cast("long").alias("n"))
    directory = _with_starts(counts, found["low"] or 0, found["high"] or 0).drop("n")
    rank = F.expr("start + bit_count(bits & ~shiftleft(-1L, int(_id & 63)))")
    return (
        leaves.withColumn("word", F.shiftright("_id", 6)).join(directory, ["tree", "word"])
        .withColumn("place", rank).drop("word", "bits", "start", "_id")
    )


def _levels(nodes: DataFrame, most: int) -> tuple[list[DataFrame], DataFrame]:
    """The runs of every level, lowest first, and the one node that each tree comes to.

    ``nodes`` have ``tree``, ``place``, ``total``, ``digest`` and further columns, which
    stay with the lowest level; the largest tree has ``most`` of them.
    """
    levels = []
    while most > 1:
        rest = [c for c in nodes.columns if c not in ("tree", "place", "total")]
        runs = saved(
            nodes.groupBy("tree", F.shiftright("place", RUN_BITS).alias("run"))
            .agg(F.max("total").alias("total"), F.array_sort(F.collect_list(F.struct("place", *rest))).alias("children"))
        )
        levels.append(runs)
        joined = F.sha2(F.array_join("children.digest", ""), 256)
        nodes = runs.select(
            "tree", F.col("run").alias("place"), F.shiftright(F.col("total") + (1 << RUN_BITS) - 1, RUN_BITS).alias("total"),
            F.when(F.col("total") > 1, joined).otherwise(F.col("children")[0]["digest"]).alias("digest"),
        )
        most = (most + (1 << RUN_BITS) - 1) >> RUN_BITS
    return levels, nodes


def _with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest nodes, each with its ``path``: the siblings on either side, level by level upwards.

    ``tops`` have ``tree``, ``path`` (from the tree's top on) and further columns, which pass down.
    """
    nodes = tops.withColumn("place", F.lit(0).cast("long"))
    for runs in reversed(levels):
        above = nodes.drop("digest", "total").withColumnRenamed("place", "run")
        digests, slot = F.col("children.digest"), F.col("_slot")
        left = F.array_join(F.slice(digests, F.lit(1), slot), "")
        right = F.array_join(F.slice(digests, slot + 2, F.lit(1 << RUN_BITS)), "")
        step = F.when(F.col("total") > 1, F.array(F.struct(left.alias("left"), right.alias("right"))))
        nodes = (
            runs.join(above, ["tree", "run"])
            .select("*", F.posexplode("children").alias("_slot", "_child"))
            .withColumn("path", F.concat(F.coalesce(step, F.array().cast(_PATH)), "path"))
            .select("tree", "path", *[c for c in above.columns if c not in ("tree", "path", "run")], "_child.*")
        )
    return nodes


def build_manifest(docs: DataFrame, also: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``leaf``, ``path``, ``subroot`` and ``root``.

    ``path`` proves that the leaf belongs to the corpus: see ``fold``.  ``subroot`` is
    the top of the document's source; documents without a source have one of their own,
    the first.  ``also`` names further columns, computed while the documents are read.
    Repeated rows are leaves of their own, side by side.  An empty table has no rows.
    """
    also = dict(also or {})
    leaves = saved(docs.select(
        F.col("doc_id").cast("long").alias("_id"), F.col("doc_id").alias("_doc"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree"),
        document_digest(docs).alias("digest"), F.struct(F.lit(0), *[c.alias(n) for n, c in also.items()]).alias("_also"),
    ))
    nodes = saved(placed(leaves))
    most = nodes.agg(F.max("total")).first()[0] or 0
    levels, tops = _levels(nodes, max(most, 2))
    sources = saved(with_surrogate_key(tops.select("tree", F.col("digest").alias("subroot")), [F.col("tree").asc()], "place"))
    n_sources = sources.count()
    upper, top = _levels(sources.select(
        F.lit("").alias("tree"), (F.col("place") - 1).alias("place"), F.lit(n_sources).cast("long").alias("total"),
        F.col("subroot").alias("digest"), F.col("tree").alias("_source"),
    ), max(n_sources, 2))
    root = top.select("tree", F.array().cast(_PATH).alias("path"), F.col("digest").alias("root"))
    proven = _with_paths(upper, root).select(F.col("_source").alias("tree"), "path", F.col("digest").alias("subroot"), "root")
    return _with_paths(levels, proven).select(
        F.col("_doc").alias("doc_id"), F.col("digest").alias("leaf"), "path", "subroot", "root", *[f"_also.{n}" for n in also]
    )


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path hash to."""
    return F.aggregate(path, leaf, lambda below, s: F.sha2(F.concat(s["left"], below, s["right"]), 256))


def siblings(path: Column) -> Column:
    """All siblings of a path in one text, level by level, left to right."""
    return F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), "")
