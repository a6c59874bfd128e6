"""Columns and helpers that all text operators share.

A word is a run of characters other than space and the ASCII control characters
tab to carriage return.  ``bytes.split()`` without arguments cuts UTF-8 text at
exactly these characters, so Python tasks and SQL expressions agree on words.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.config import checkpoint_dir

#: A character of a word, and the space between words, as patterns.
WORD = r"[^\x20\x09-\x0D]"
SPACES = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text as an array; a missing text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def count_words(text: Column) -> Column:
    """The number of words of a text as a ``long``."""
    return F.size(words(text)).cast("long")


def exact_id(key: Column) -> Column:
    """An id as text, for Python tasks: pandas rounds large numbers where others are missing."""
    return key.cast("string")


def thrifty(function: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``function`` for ``mapInPandas``, after which free memory goes back to the system.

    Python workers live on from task to task, and otherwise keep what their largest task took.
    """

    def run(frames: Iterator) -> Iterator:
        try:
            yield from function(frames)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
            if trim:
                trim(0)

    return run


def map_keyed(df: DataFrame, key: str, function: Callable[[Iterator], Iterator], columns: str) -> DataFrame:
    """``mapInPandas`` whose first result column is the rows' ``key``, unchanged, beside ``columns``.

    Whole numbers reach ``function`` as text, and turn back afterwards.
    """
    kind = df.schema[key].dataType
    number = isinstance(kind, T.IntegralType)
    sent = df.withColumn(key, exact_id(F.col(key))) if number else df
    mapped = sent.mapInPandas(thrifty(function), f"{key} {'string' if number else kind.simpleString()}, {columns}")
    return mapped.withColumn(key, F.col(key).cast(kind)) if number else mapped


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also where lambdas repeat it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
