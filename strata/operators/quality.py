"""Data-quality checks.

Most checks return the offending rows and pass when the result is empty;
profiles return what there is to review.  Every check is a lazy DataFrame:
counting checks aggregate map-side first, so a value that holds a third of the
rows is collapsed before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.cleanse import (
    differs_from_trimmed,
    expected_amount,
    fold_key,
    has_leading_space,
    repair_amount,
    repair_price,
)


def key_text(c: str | Column, fold: bool) -> Column:
    """A key as text: folded (upper case, no trailing spaces) or as decimal text."""
    c = F.col(c) if isinstance(c, str) else c
    return fold_key(c) if fold else c.cast("string")


def check_primary_key(df: DataFrame, key: str, fold_text: bool = True) -> DataFrame:
    """Repeated or NULL keys with their row counts.

    Text keys group ignoring case and trailing spaces when ``fold_text``.  A NULL
    key group is reported even when it holds a single row.
    Columns: key_value, row_count.
    """
    is_text = dict(df.dtypes)[key] == "string"
    value = key_text(key, fold_text and is_text)
    grouped = df.groupBy(value.alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
    return grouped.where((F.col("row_count") > 1) | F.col("key_value").isNull())


def _long_form(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per input row and column: column_name, value (as text)."""
    return df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                    for c in cols
                ]
            )
        ).alias("cell")
    ).select("cell.column_name", "cell.value")


def check_whitespace(df: DataFrame, cols: Sequence[str], trailing: bool = False) -> DataFrame:
    """Distinct values with unwanted spaces, with counts.

    By default a value is flagged when a space precedes its first non-space
    character.  With ``trailing`` any value that differs from its trimmed form is
    flagged.  Columns: column_name, value, row_count.
    """
    cells = _long_form(df, cols)
    flagged = differs_from_trimmed("value") if trailing else has_leading_space("value")
    return (
        cells.where(flagged)
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def profile_domain(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct raw values of low-cardinality columns, NULL included, with counts.

    Columns: column_name, value, row_count.
    """
    return (
        _long_form(df, cols)
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def check_non_negative(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value is NULL or negative; zero passes."""
    c = F.col(col)
    return df.where(c.isNull() | (c < 0))


def check_references(
    child: DataFrame,
    child_key: str,
    parent: DataFrame,
    parent_key: str,
    fold_text: bool = True,
) -> DataFrame:
    """Distinct child references that find no parent key, with row counts.

    NULL references are skipped.  The child is first reduced to its distinct
    references, so the anti join shuffles one row per value, not per child row.
    Columns: ref_value (as stored, integers as decimal text), row_count.
    """
    is_text = dict(child.dtypes)[child_key] == "string"
    fold = fold_text and is_text
    refs = (
        child.where(F.col(child_key).isNotNull())
        .groupBy(F.col(child_key).alias("_ref"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    keys = parent.select(F.col(parent_key).alias("_parent")).where(F.col("_parent").isNotNull())
    ref_match = key_text("_ref", fold) if fold else F.col("_ref").cast(dict(parent.dtypes)[parent_key])
    parent_match = key_text("_parent", fold) if fold else F.col("_parent")
    # Both sides are spread by the key: several checks run at once, and broadcast
    # keys of all of them would add up in the driver's memory.
    asked, known = refs.withColumn("_match", ref_match), keys.select(parent_match.alias("_parent"))
    missing = asked.join(known, F.col("_match") == F.col("_parent"), "left_anti")
    return missing.select(F.col("_ref").cast("string").alias("ref_value"), "row_count")


def int_date_out_of_range(col: str, lo: int = 20000101, hi: int = 20300101) -> Column:
    """An integer date that is at most 0, not eight characters long, or outside [lo, hi]."""
    c = F.col(col)
    return (c <= 0) | (F.length(c.cast("string")) != 8) | (c > hi) | (c < lo)


def check_int_date(df: DataFrame, col: str, lo: int = 20000101, hi: int = 20300101) -> DataFrame:
    """Rows with an implausible integer ``yyyyMMdd`` date; 0 is shown as NULL, NULL passes."""
    return df.where(int_date_out_of_range(col, lo, hi)).withColumn(
        col, F.nullif(F.col(col), F.lit(0))
    )


def check_date_order(df: DataFrame, first: str, later: Sequence[str]) -> DataFrame:
    """Rows where ``first`` falls after any of the ``later`` dates; equal dates pass."""
    cond = F.lit(False)
    for c in later:
        cond = cond | (F.col(first) > F.col(c))
    return df.where(cond)


def amount_is_bad(amount: str, quantity: str, price: str) -> Column:
    """Amount differs from quantity x price, or any of the three is NULL or not positive."""
    a, q, p = F.col(amount), F.col(quantity), F.col(price)
    return (
        (a != q * p)
        | a.isNull()
        | q.isNull()
        | p.isNull()
        | (a <= 0)
        | (q <= 0)
        | (p <= 0)
    )


def check_amounts(df: DataFrame, amount: str, quantity: str, price: str) -> DataFrame:
    """Distinct (amount, quantity, price) triples that break the amount rule."""
    return df.where(amount_is_bad(amount, quantity, price)).select(amount, quantity, price).distinct()


def preview_repairs(df: DataFrame, amount: str, quantity: str, price: str) -> DataFrame:
    """Raw and repaired amount and price side by side for rows failing the amount rule.

    Columns: old_sales, old_price, new_sales, <quantity>, new_price; distinct rows.
    """
    return (
        df.where(amount_is_bad(amount, quantity, price))
        .select(
            F.col(amount).alias("old_sales"),
            F.col(price).alias("old_price"),
            repair_amount(amount, quantity, price).alias("new_sales"),
            F.col(quantity),
            repair_price(amount, quantity, price).alias("new_price"),
        )
        .distinct()
    )


def check_future_dates(df: DataFrame, col: str, as_of: Column) -> DataFrame:
    """Rows whose date lies after ``as_of`` (a date counts as its midnight)."""
    return df.where(F.col(col).cast("timestamp_ntz") > as_of)


def check_join_fanout(df: DataFrame, key: Column) -> DataFrame:
    """Keys that occur in more than one row. Columns: key_value, row_count."""
    return (
        df.groupBy(key.alias("key_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def profile_conflicts(df: DataFrame, a: str, b: str, resolved: Column) -> DataFrame:
    """Sorted distinct (a, b) combinations with their resolved value."""
    return (
        df.select(a, b)
        .distinct()
        .select(a, b, resolved.alias("resolved"))
        .orderBy(F.col(a).asc_nulls_first(), F.col(b).asc_nulls_first())
    )


@dataclass(frozen=True)
class RowCheck:
    """Counts the rows matching ``flagged``."""

    name: str
    flagged: Column


@dataclass(frozen=True)
class ValueCheck:
    """Counts the distinct ``value`` texts among rows matching ``where``.

    With ``repeated_or_null`` only values held by more than one row, or NULL,
    count (a primary-key check).
    """

    name: str
    value: Column
    where: Column | None = None
    repeated_or_null: bool = False


def check_summary(df: DataFrame, checks: Sequence[RowCheck | ValueCheck]) -> DataFrame:
    """Violation counts of many checks over one table in a single pass.

    Every row emits one (check, value) cell per check that applies to it; one
    aggregate, combined map-side, groups the cells, and each check's count is
    read from its groups.  The table is scanned once however many checks run.
    Columns: check, violations; every check appears, with 0 when it finds nothing.
    """
    cells = []
    for c in checks:
        if isinstance(c, RowCheck):
            cond, value = c.flagged, F.lit(None).cast("string")
        else:
            cond = F.lit(True) if c.where is None else c.where
            value = c.value.cast("string")
        cells.append(F.when(cond, F.struct(F.lit(c.name).alias("check"), value.alias("value"))))
    emitted = df.select(F.explode(F.array(*cells)).alias("cell")).where(F.col("cell").isNotNull())
    groups = emitted.groupBy("cell.check", "cell.value").agg(F.count(F.lit(1)).alias("n"))
    row_checks = [c.name for c in checks if isinstance(c, RowCheck)]
    key_checks = [c.name for c in checks if isinstance(c, ValueCheck) and c.repeated_or_null]
    counted = (
        F.when(F.col("check").isin(row_checks), F.col("n"))
        .when(F.col("check").isin(key_checks), ((F.col("n") > 1) | F.col("value").isNull()).cast("long"))
        .otherwise(F.lit(1))
    ) if row_checks or key_checks else F.lit(1)
    per_check = groups.groupBy("check").agg(F.sum(counted).cast("long").alias("violations"))
    names = df.sparkSession.createDataFrame([(c.name,) for c in checks], "check string")
    return names.join(F.broadcast(per_check), "check", "left").select(
        "check", F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations")
    )


__all__ = [
    "RowCheck",
    "ValueCheck",
    "amount_is_bad",
    "check_summary",
    "has_leading_space",
    "check_amounts",
    "check_date_order",
    "check_future_dates",
    "check_int_date",
    "check_join_fanout",
    "check_non_negative",
    "check_primary_key",
    "check_references",
    "check_whitespace",
    "expected_amount",
    "int_date_out_of_range",
    "preview_repairs",
    "profile_conflicts",
    "profile_domain",
]
