"""Erase customers from every layer of the warehouse, while their sales still count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.config import AsOf, checkpointed
from strata.functions.cleanse import fold_key, strip_prefix, strip_separators
from strata.operators.joins import lookup_join
from strata.plans.pipeline import load_silver, publish_gold
from strata.schemas import BRONZE, TABLE_ORDER
from strata.sources.tables import BRONZE_LAYER, Warehouse

RESULT = "table_name string, rows_before bigint, rows_removed bigint, rows_cleared bigint, rows_after bigint"


def erase_customers(warehouse: Warehouse, ids: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Remove the customers named in ``ids`` (one column) from the stored tables.

    Customer and ERP rows go, also those known only by the customer's number; sales lines
    stay and lose the id.  Silver and gold are then rebuilt.  The customer table, which
    leads from ids to numbers, is rewritten last: a run that was stopped anywhere can
    simply be repeated, and a repeated run removes nothing more.  One row per bronze table
    says what changed.
    """
    stored = {t: warehouse.read(BRONZE_LAYER, t, BRONZE[t]) for t in TABLE_ORDER}
    erased = checkpointed(ids.select(F.col(ids.columns[0]).cast("long").alias("_id")).where("_id is not null").distinct())
    customers = stored["crm_cust_info"]
    theirs = lookup_join(customers, erased, [F.col("cst_id")], [F.col("_id")], "left_semi")
    numbers = checkpointed(theirs.select(fold_key("cst_key").alias("_number")).where("_number is not null").distinct())

    # A customer row with another id of its own belongs to somebody else, whatever its number.
    own_number = F.when(F.col("cst_id").isNull(), fold_key("cst_key"))
    others = lookup_join(customers, erased, [F.col("cst_id")], [F.col("_id")], "left_anti")
    sales = lookup_join(stored["crm_sales_details"], erased, [F.col("sls_cust_id")], [F.col("_id")])
    kept = {
        "crm_sales_details": sales.withColumn("sls_cust_id", F.when(F.col("_id").isNull(), F.col("sls_cust_id"))),
        "erp_cust_az12": lookup_join(
            stored["erp_cust_az12"], numbers, [fold_key(strip_prefix("cid"))], [F.col("_number")], "left_anti"),
        "erp_loc_a101": lookup_join(
            stored["erp_loc_a101"], numbers, [fold_key(strip_separators("cid"))], [F.col("_number")], "left_anti"),
        "crm_cust_info": lookup_join(others, numbers, [own_number], [F.col("_number")], "left_anti"),
    }
    changes = []
    for table, rows in kept.items():
        before = stored[table].count()
        rows = checkpointed(rows)  # the table is read and replaced in one job
        cleared = rows.where("_id is not null").count() if "_id" in rows.columns else 0
        after = warehouse.replace(BRONZE_LAYER, table, rows.select(*BRONZE[table].names))
        changes.append((table, before, before - after, cleared, after))
    load_silver({t: warehouse.read(BRONZE_LAYER, t, BRONZE[t]) for t in TABLE_ORDER}, warehouse, as_of)
    publish_gold(warehouse)
    return warehouse.spark.createDataFrame(changes, RESULT)
