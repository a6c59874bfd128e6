"""Typing delivered source files, given as text lines, into bronze rows.

A delivery is a DataFrame of ``file_name, line_no, line``: one row per text line,
``line_no`` increasing within a file.  The first line of each file is a header.
Every other line is split on every comma (no quoting: quote characters stay part
of the value), its fields bind by position to the columns of the file's bronze
table, and each field is converted with built-in expressions:

- empty field: NULL;
- text: kept as is, spaces and quotes included, at most 50 characters;
- integer: optionally signed decimal digits within the column type's range;
- date: ``yyyy-MM-dd`` or ``yyyyMMdd``, and the date must exist.

A line that cannot be typed is rejected with one reason: ``field_count`` when it
has the wrong number of fields, otherwise the reason of its first failing field
in position order (``bad_integer``, ``bad_date`` or ``too_long``).

Typing is a map-only projection, so it runs at scan speed and never shuffles;
finding each file's header line takes one small aggregate over ``line_no``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schemas import BRONZE, MAX_TEXT_LENGTH, SOURCE_FILES

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

REASON_FIELD_COUNT = "field_count"
REASON_BAD_INTEGER = "bad_integer"
REASON_BAD_DATE = "bad_date"
REASON_TOO_LONG = "too_long"

_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
_ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_COMPACT_DATE_TEXT = r"^[0-9]{8}\z"

TABLE_OF_FILE = dict(SOURCE_FILES)


def _value(text: Column, dtype: T.DataType) -> Column:
    """The typed value of one field's text; NULL when empty or when it does not convert."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return F.when(text.rlike(_INTEGER_TEXT), text.try_cast(dtype))
    if isinstance(dtype, T.DateType):
        return F.when(text.rlike(_ISO_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd")).when(
            text.rlike(_COMPACT_DATE_TEXT), F.try_to_date(text, "yyyyMMdd")
        )
    raise TypeError(f"no text conversion for {dtype}")


def _failure(text: Column, value: Column, dtype: T.DataType) -> Column:
    """Why one field fails, or NULL when it converts."""
    if isinstance(dtype, T.StringType):
        return F.when(F.length(text) > MAX_TEXT_LENGTH, REASON_TOO_LONG)
    reason = REASON_BAD_DATE if isinstance(dtype, T.DateType) else REASON_BAD_INTEGER
    return F.when(text.isNotNull() & value.isNull(), reason)



def type_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Type data lines (header already removed) against ``schema``.

    Returns the input columns, ``reason`` (NULL for a good line) and one column
    per schema field, holding the typed value (NULL on a rejected line).

    The work is staged in projections (split once, then field texts, values,
    and the reason) so that each line is split and each field converted once;
    every step is a built-in expression inside whole-stage generated code.
    The good and rejected line counts are observed as query metrics; a filter
    on ``reason`` above them is not pushed back into the typing projections,
    so selecting good or rejected lines does not type a line twice.
    """
    keep = lines.columns
    n = len(schema)
    texts = [f"_text{i}" for i in range(n)]
    split = lines.select(*keep, F.split(F.col("line"), ",", -1).alias("_fields"))
    fields = split.select(
        *keep,
        (F.size("_fields") == n).alias("_count_ok"),
        *[F.nullif(F.get(F.col("_fields"), i), F.lit("")).alias(texts[i]) for i in range(n)],
    )
    values = fields.select(
        *keep,
        "_count_ok",
        *texts,
        *[_value(F.col(t), f.dataType).cast(f.dataType).alias(f.name) for t, f in zip(texts, schema.fields)],
    )
    failures = [_failure(F.col(t), F.col(f.name), f.dataType) for t, f in zip(texts, schema.fields)]
    reasons = values.select(
        *keep,
        F.when(~F.col("_count_ok"), REASON_FIELD_COUNT).otherwise(F.coalesce(*failures)).alias("reason"),
        *schema.names,
    )
    good = F.col("reason").isNull()
    counted = reasons.observe(
        f"typed_lines_{uuid.uuid4().hex}",
        F.count_if(good).alias("good_lines"),
        F.count_if(~good).alias("rejected_lines"),
    )
    return counted.select(*keep, "reason", *[F.when(good, F.col(c)).alias(c) for c in schema.names])


def header_lines(lines: DataFrame) -> dict[str, int]:
    """Each delivered file's header line number (its lowest ``line_no``).

    One aggregate over the known source files; at most one small row per file
    reaches the driver.
    """
    known = [f for f, _ in SOURCE_FILES]
    rows = (
        lines.where(F.col("file_name").isin(known))
        .groupBy("file_name")
        .agg(F.min("line_no").alias("header_no"))
        .collect()
    )
    return {r["file_name"]: r["header_no"] for r in rows}


def file_lines(lines: DataFrame, file_name: str, header_no: int | None = None) -> DataFrame:
    """The data lines of one delivered file, header skipped.

    Without ``header_no`` the header is found by a scalar subquery.
    """
    one = lines.where(F.col("file_name") == file_name)
    if header_no is None:
        return one.where(F.col("line_no") != one.select(F.min("line_no")).scalar())
    return one.where(F.col("line_no") != F.lit(header_no))


def typed_file(lines: DataFrame, file_name: str) -> DataFrame:
    """All data lines of one file, typed against its bronze table (see ``type_lines``)."""
    return type_lines(file_lines(lines, file_name), BRONZE[TABLE_OF_FILE[file_name]])


def accepted_rows(typed: DataFrame, schema: T.StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """The good lines of a typed file as bronze rows (plus any ``keep`` columns)."""
    return typed.where(F.col("reason").isNull()).select(*keep, *schema.names)


def rejected_lines(typed: DataFrame) -> DataFrame:
    """The quarantined lines of a typed file: file_name, line_no, line, reason."""
    return typed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def read_delivery_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the six source files of a delivery folder as text lines.

    ``line_no`` is ``monotonically_increasing_id`` of the text scan: it increases
    with the position in each file (with gaps between splits), so the lowest
    one is the header.  CRLF and LF line ends are both accepted.
    """
    parts = []
    for file_name, _ in SOURCE_FILES:
        text = spark.read.text(f"{folder.rstrip('/')}/{file_name}")
        parts.append(
            text.select(
                F.lit(file_name).alias("file_name"),
                F.monotonically_increasing_id().alias("line_no"),
                F.col("value").alias("line"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
