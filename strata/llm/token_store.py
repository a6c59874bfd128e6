"""Token ids of a corpus in shard files of wavelet matrices.

A shard is one compressed Parquet file, written by Spark so that a retried task
replaces its own output.  Its rows are segments of whole documents in id order:
their ids and lengths beside one wavelet matrix of their tokens, which can be read
at any position, counted and searched without decoding.
"""

from __future__ import annotations

import functools
import json
import os
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import target_partitions
from strata.llm.text import exact_id
from strata.llm.wavelet import WaveletMatrix

# A segment is closed once it holds so many tokens.
SEGMENT_TOKENS = 1_000_000
# Characters of text that are encoded together.
TEXT_AT_ONCE = 2_000_000
_SEGMENTS = (
    "shard int, segment int, tokens_before long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, matrix binary"
)
_MARKS = ".,;:!?#$%&*|()[]{}<>/+=~^\"-"
_WORDS_KNOWN = 1_000_000


class WordTokenizer:
    """Encodes texts with a tokenizer that treats the words between spaces one by one.

    This holds for vocabularies with word ends that drop white space.  Distinct
    words are encoded once, plain ones many at a time; the ids equal those of the
    whole text.
    """

    def __init__(self, file: str) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(file)
        settings = json.loads(self._tokenizer.to_str())
        suffix = settings["model"].get("end_of_word_suffix")
        self._lowers = '"Lowercase"' in json.dumps(settings["normalizer"])
        vocabulary = self._tokenizer.get_vocab()
        self.size = max(vocabulary.values()) + 1
        self._ends = np.zeros(self.size, bool)
        self._ends[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self._by_word = bool(suffix)
        self._known: dict[str, bytes] = {}  # ids as 32-bit numbers

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, np.uint32).tobytes() for e in found]

    def _learn(self, words: set[str]) -> None:
        """Encode words that are not known yet; a plain one is letters with marks after them."""
        known = self._known
        if len(known) > _WORDS_KNOWN:
            known.clear()
        plain: set[str] = set()
        whole: set[str] = set()
        marked: list[tuple[str, str, str]] = []
        for word in words.difference(known):
            letters = word.rstrip(_MARKS)
            if not letters.isalpha():
                whole.add(word)
            elif len(letters) == len(word):
                plain.add(word)
            else:
                plain.add(letters)
                marks = word[len(letters) :]
                whole.add(marks)
                marked.append((word, letters, marks))
        new = list(plain.difference(known))
        if new:
            joined = self._encode([" ".join(new)])[0]
            ends = (np.flatnonzero(self._ends[np.frombuffer(joined, np.uint32)]) * 4 + 4).tolist()
            if len(ends) == len(new):
                known.update(zip(new, [joined[a:b] for a, b in zip([0, *ends], ends)]))
            else:
                whole.update(new)
        rest = list(whole.difference(known))
        known.update(zip(rest, self._encode(rest)))
        for word, letters, marks in marked:
            known[word] = known[letters] + known[marks]

    def _words(self, text: str) -> list[str]:
        """The words of a text, in lower case where the tokenizer lowers them in the same way."""
        if self._lowers and "|>" not in text:  # the end of a control token, whose case matters
            try:
                text.encode("latin-1")
                text = text.lower()
            except UnicodeEncodeError:
                pass
        return text.split()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        # Python also splits at these characters, the tokenizer does not.
        if not self._by_word or any(c in t for t in texts for c in "\x1c\x1d\x1e\x1f"):
            return [np.frombuffer(ids, np.uint32) for ids in self._encode(texts)]
        split = [self._words(t) for t in texts]
        self._learn(set().union(*split))
        known = self._known.__getitem__
        return [np.frombuffer(b"".join(map(known, words)), np.uint32) for words in split]


@functools.lru_cache(maxsize=1)
def word_tokenizer(file: str) -> WordTokenizer:
    """The tokenizer of a file; later tasks of a Python worker find its words known."""
    return WordTokenizer(file)


def write_tokens(
    docs: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = 2, key: str = "doc_id", text: str = "text"
) -> None:
    """Tokenize every text, add ``end_id``, and write the ids in ascending order of the key.

    Missing and empty texts have the end id alone.  Rows without a key come first;
    rows that repeat a key stay side by side.  ``tokenizer_file`` defaults to
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.  Only one
    segment at a time is held in memory.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def segments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = word_tokenizer(file)
        bits = max(tokenizer.size - 1, end_id).bit_length()
        shard, number, before = TaskContext.get().partitionId(), 0, 0
        keys: list[int | None] = []
        ids: list[np.ndarray] = []
        lengths: list[int] = []
        end = np.array([end_id], np.uint32)

        def closed() -> pd.DataFrame:
            tokens = np.concatenate(ids)
            row = (shard, number, before, len(tokens), keys, lengths, WaveletMatrix.build(tokens, bits).to_bytes())
            return pd.DataFrame([row], columns=[c.split()[0] for c in _SEGMENTS.split(", ")])

        size = 0
        for rows in frames:
            # About as much text at a time, however long the texts are.
            piece = rows["_text"].str.len().fillna(0).cumsum() // TEXT_AT_ONCE
            for _, part in rows.groupby(piece):
                for k, tokens in zip(part["_key"], tokenizer.encode([t or "" for t in part["_text"]])):
                    keys.append(None if k is None else int(k))
                    ids += (tokens, end)
                    lengths.append(len(tokens) + 1)
                    size += len(tokens) + 1
                    if size >= SEGMENT_TOKENS:
                        yield closed()
                        number, before, size, keys, ids, lengths = number + 1, before + size, 0, [], [], []
        if ids:
            yield closed()

    source = docs.select(F.col(key).cast("long").alias("_key"), F.col(text).cast("string").alias("_text"))
    # Rows without a key, or with the same one, are spread by their texts.
    order = ["_key", F.xxhash64("_text"), "_text"]
    ordered = source.repartitionByRange(target_partitions(docs.sparkSession), *order[:2]).sortWithinPartitions(*order)
    ordered.withColumn("_key", exact_id(F.col("_key"))).mapInPandas(segments, _SEGMENTS).write.option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """One row per document from the shard files at ``path``.

    Columns: the key, ``start`` (ids of all documents before it), ``n_tokens`` (end
    id included) and ``ids_crc32`` (of the ids as little-endian 32-bit numbers).
    """

    def documents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            for row in rows.itertuples(index=False):
                ids = WaveletMatrix.from_bytes(row.matrix).decode().astype("<u4")
                ends = np.cumsum(row.doc_tokens)
                starts = ends - row.doc_tokens
                yield pd.DataFrame({
                    "_key": row.doc_ids,
                    "start": starts + row.start,
                    "n_tokens": row.doc_tokens,
                    "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)],
                })

    placed = _placed(spark, path).select("start", F.transform("doc_ids", exact_id).alias("doc_ids"), "doc_tokens", "matrix")
    found = placed.mapInPandas(documents, "_key string, start long, n_tokens long, ids_crc32 long")
    return found.select(F.col("_key").cast("long").alias(key), "start", "n_tokens", "ids_crc32")


def _placed(spark: SparkSession, path: str) -> DataFrame:
    """The stored segments, each with ``start``, the number of tokens in all segments before it."""
    stored = spark.read.parquet(path)
    # One row per shard.
    totals = stored.groupBy("shard").agg(F.sum("n_tokens").alias("n")).orderBy("shard").collect()
    offsets = np.cumsum([0, *[r["n"] for r in totals]]).tolist()
    table = spark.createDataFrame([(r["shard"], o) for r, o in zip(totals, offsets)], "_shard int, _offset long")
    return stored.join(F.broadcast(table), F.col("shard") == F.col("_shard")).withColumn(
        "start", F.col("tokens_before") + F.col("_offset")
    )


def count_tokens(spark: SparkSession, path: str, tokens: Sequence[int]) -> DataFrame:
    """How often each token id occurs in the shard files: ``token`` and ``n``, counted without decoding them."""
    wanted = sorted({int(t) for t in tokens})

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            for data in rows["matrix"]:
                matrix = WaveletMatrix.from_bytes(data)
                yield pd.DataFrame({"token": wanted, "n": [matrix.count(t) for t in wanted]})

    found = spark.read.parquet(path).select("matrix").mapInPandas(counted, "token long, n long")
    return found.groupBy("token").agg(F.sum("n").alias("n"))


def find_token(spark: SparkSession, path: str, token: int, key: str = "doc_id") -> DataFrame:
    """Where a token id occurs: the key, and ``at``, its place among the document's ids from 0.

    Only the blocks that lead to an occurrence are read from a segment's matrix.
    """

    def located(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            for row in rows.itertuples(index=False):
                at = WaveletMatrix.from_bytes(row.matrix).find(token)
                ends = np.cumsum(row.doc_tokens)
                document = np.searchsorted(ends, at, side="right")
                yield pd.DataFrame({"_key": row.doc_ids[document], "at": at - (ends - row.doc_tokens)[document]})

    stored = spark.read.parquet(path).select(F.transform("doc_ids", exact_id).alias("doc_ids"), "doc_tokens", "matrix")
    return stored.mapInPandas(located, "_key string, at long").select(F.col("_key").cast("long").alias(key), "at")
