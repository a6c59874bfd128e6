"""A full history of customers, brought forward by one extract after another.

An extract lists all customers of its day.  A customer whose row differs from the open
version gets a new version; one that the extract lacks, or changes, has its version closed
the day before.  Unchanged customers keep their version, so an extract that is applied
again changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.dedup import latest_per_key
from strata.schemas import BRONZE
from strata.sources.tables import SILVER_LAYER, Warehouse

HISTORY = "customer_history"
COLUMNS = BRONZE["crm_cust_info"].names
_KEY = "cst_id"


def one_row_per_customer(extract: DataFrame) -> DataFrame:
    """The newest row of each customer of an extract; empty text counts as missing."""
    text = {name for name, kind in extract.dtypes if kind == "string"}
    cleaned = extract.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in text else F.col(c) for c in COLUMNS])
    return latest_per_key(cleaned, [_KEY], "cst_create_date")


def bring_forward(history: DataFrame, extract: DataFrame, day: dt.date) -> DataFrame:
    """``history`` after the customers of ``day``: the columns of both, with ``valid_from`` and ``valid_to``.

    Only open versions are compared with the extract; closed ones pass through.  A version
    opened on ``day`` itself by an extract that is now corrected leaves no trace.
    """
    names = [_KEY, "valid_from", "valid_to", *COLUMNS[1:]]
    today = F.lit(day)
    closed = history.where("valid_to is not null").select(*names)
    open_ones = history.where("valid_to is null").select(F.col(_KEY).alias("_id"), "valid_from", F.struct(*COLUMNS).alias("_old"))
    new = one_row_per_customer(extract).select(_KEY, F.struct(*COLUMNS).alias("_new"))
    both = open_ones.join(new, F.col("_id") == F.col(_KEY), "full")
    same = F.col("_old").isNotNull() & F.col("_old").eqNullSafe(F.col("_new"))
    ended = F.struct("valid_from", F.date_sub(today, 1).alias("valid_to"), F.col("_old").alias("row"))
    began = F.struct(today.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), F.col("_new").alias("row"))
    kept = F.struct("valid_from", F.lit(None).cast("date").alias("valid_to"), F.col("_old").alias("row"))
    versions = F.when(same, F.array(kept)).otherwise(F.array_compact(F.array(
        F.when(F.col("_old").isNotNull() & (F.col("valid_from") < today), ended), F.when(F.col("_new").isNotNull(), began)
    )))
    current = both.select(F.inline(versions)).select("valid_from", "valid_to", "row.*")
    return closed.unionByName(current.select(*names))


def apply_extract(warehouse: Warehouse, extract: DataFrame, day: dt.date) -> DataFrame:
    """Bring the stored history forward by the customers of ``day`` and return it.

    Extracts come in order of their days.  The new history replaces the stored one
    only once it is complete, so a failed run leaves that as it was and can be repeated.
    """
    if warehouse.exists(SILVER_LAYER, HISTORY):
        history = warehouse.read(SILVER_LAYER, HISTORY)
        # A version that was closed the day before counts as well: the extract of its day has been applied.
        last = history.agg(F.greatest(F.max("valid_from"), F.date_add(F.max("valid_to"), 1))).first()[0]
        if last and day < last:
            raise ValueError(f"customers of {day} come after those of {last}, which are already in the history")
    else:
        nothing = F.lit(None).cast("date")
        history = extract.limit(0).select(*COLUMNS, nothing.alias("valid_from"), nothing.alias("valid_to"))
    warehouse.replace(SILVER_LAYER, HISTORY, bring_forward(history, extract, day))
    return warehouse.read(SILVER_LAYER, HISTORY)
