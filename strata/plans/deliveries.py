"""Deliveries against stored tables: append sales, update customers, preview changes."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.config import AsOf, checkpointed, now_as_of, tasks_for
from strata.operators.dedup import latest_per_key
from strata.operators.keys import with_surrogate_key
from strata.plans.pipeline import REJECTS_LAYER
from strata.plans.silver import silver_sales
from strata.schemas import BRONZE, SOURCE_FILES
from strata.sources.delivery import accepted_rows, rejected_lines, typed_file
from strata.sources.tables import SILVER_LAYER, Warehouse

SALES = "crm_sales_details"
CUSTOMERS = "customers"
APPENDED = "appended_sales"


def append_sales(lines: DataFrame, warehouse: Warehouse, as_of: AsOf = None) -> None:
    """Clean a delivery's sales lines and add them to the stored silver sales.

    Earlier rows stay as they are, and nothing is merged: a delivery appended
    twice is stored twice.  Its rejected lines are added to ``appended_sales`` in the
    rejects layer, with a ``delivery_id``, once the good ones are stored.  A failure leaves the
    sales table unchanged.
    """
    typed = typed_file(lines, "sales_details.csv")
    cleaned = silver_sales(accepted_rows(typed, BRONZE[SALES]), as_of or now_as_of())
    warehouse.append(SILVER_LAYER, SALES, cleaned)
    rejected = rejected_lines(typed).withColumn("delivery_id", F.lit(uuid.uuid4().hex))
    warehouse.append(REJECTS_LAYER, APPENDED, rejected)


def _newest(customers: DataFrame) -> DataFrame:
    return latest_per_key(customers, ["cst_id"], "cst_create_date")


def merge_customers(stored: DataFrame, extract: DataFrame) -> DataFrame:
    """Stored customers, each with its ``customer_key``, brought up to date from an extract.

    A customer takes the extract's row unless the stored one was created later
    (a missing date counts as earliest).  Known customers keep their keys; new
    ones continue after the highest key, in id order.  ``change`` is ``added``,
    ``replaced`` or ``kept``.
    """
    columns = BRONZE["crm_cust_info"].names
    old = stored.select("customer_key", F.col("cst_id").alias("_id"), F.struct(*columns).alias("_old"))
    new = _newest(extract).select("cst_id", F.struct(*columns).alias("_new"))
    both = old.join(new, F.col("_id") == F.col("cst_id"), "full")
    before, after = F.col("_old.cst_create_date"), F.col("_new.cst_create_date")
    newer = F.col("_new").isNotNull() & (before.isNull() | F.coalesce(after >= before, F.lit(False)))
    change = F.when(F.col("_old").isNull(), "added").when(newer, "replaced").otherwise("kept")
    merged = both.select(
        "customer_key", change.alias("change"), F.when(change == "kept", F.col("_old")).otherwise(F.col("_new")).alias("_row")
    ).select("customer_key", "change", "_row.*")
    highest = stored.agg(F.coalesce(F.max("customer_key"), F.lit(0))).first()[0]
    added = with_surrogate_key(
        merged.where("change = 'added'").drop("customer_key"), [F.col("cst_id").asc()], "customer_key"
    ).withColumn("customer_key", F.col("customer_key") + F.lit(highest))
    order = ["cst_id", "customer_key", "change", *columns[1:]]
    return merged.where("change <> 'added'").select(*order).unionByName(added.select(*order))


def update_customers(extract: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Bring the warehouse's keyed customer table up to date; the first extract creates it."""
    if warehouse.exists(SILVER_LAYER, CUSTOMERS):
        stored = warehouse.read(SILVER_LAYER, CUSTOMERS)
    else:
        stored = extract.limit(0).withColumn("customer_key", F.lit(0).cast("long"))
    # Checkpointed, since the table is read and replaced in one job.
    warehouse.replace(SILVER_LAYER, CUSTOMERS, checkpointed(merge_customers(stored, extract)))
    return warehouse.read(SILVER_LAYER, CUSTOMERS)


def _changes(table: str, stored: DataFrame, delivered: DataFrame, lines: int) -> DataFrame:
    """The counts of one table; ``lines`` is at least the number of delivered rows."""
    columns = BRONZE[table].names
    text = {name for name, kind in stored.dtypes if kind == "string"}

    def side(df: DataFrame, is_stored: int) -> DataFrame:
        values = [F.nullif(F.col(c), F.lit("")).alias(c) if c in text else F.col(c) for c in columns]
        return df.select(*values, F.lit(is_stored).alias("_s"), F.lit(1 - is_stored).alias("_d"))

    # Most rows are unlike all others and stay in a task's memory, so the tasks follow their number.
    both = side(stored, 1).unionByName(side(delivered, 0)).repartition(tasks_for(stored.count() + lines), *columns)
    rows = both.groupBy(*columns).agg(F.sum("_s").alias("_s"), F.sum("_d").alias("_d"))

    def total(value) -> F.Column:
        return F.coalesce(F.sum(value), F.lit(0))

    same = F.least("_s", "_d")
    return rows.agg(
        total("_s").alias("stored_rows"),
        total("_d").alias("delivered_rows"),
        total(same).alias("unchanged_rows"),
        total(F.col("_s") - same).alias("vanishing_rows"),
        total(F.col("_d") - same).alias("new_rows"),
    ).select(F.lit(table).alias("table_name"), "*")


def preview_changes(lines: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """How many rows of each stored table a delivery keeps, drops and adds.

    Whole rows are compared, repeats counted; empty text equals NULL, which a
    delivered file cannot tell apart.  Nothing is written.
    """
    known = lines.where(F.col("file_name").isin([name for name, _ in SOURCE_FILES]))
    sizes = {r["file_name"]: r["count"] for r in known.groupBy("file_name").count().collect()}
    parts = [
        _changes(table, stored[table], accepted_rows(typed_file(lines, file_name), BRONZE[table]), sizes.get(file_name, 0))
        for file_name, table in SOURCE_FILES
    ]
    return reduce(DataFrame.unionByName, parts)
