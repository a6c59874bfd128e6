"""Erasing customers: what goes, what stays, and a rerun after a stop."""

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from strata.plans import erasure
from strata.plans import reports as R
from strata.schemas import BRONZE, TABLE_ORDER
from strata.sources.tables import Warehouse


def _yearly(warehouse):
    sales = warehouse.read("silver", "crm_sales_details")
    return {tuple(r) for r in sales.groupBy(F.year("sls_order_date")).agg(F.sum("sls_sales")).collect()}


def _numbers(rows, column):
    return [(r[column] or "").rstrip().upper() for r in rows]


def test_erased_customers_leave_every_layer_even_after_a_stop(spark, scratch_dir, monkeypatch):
    folder, warehouse = data_dir("odd"), Warehouse(spark, scratch_dir)
    raw = {t: R.bronze(spark, folder, t) for t in TABLE_ORDER}
    for table in TABLE_ORDER:
        warehouse.replace("bronze", table, raw[table])
    R.P.load_silver(raw, warehouse, R.REPORT_AS_OF)
    before = _yearly(warehouse)
    ids = raw["crm_cust_info"].select("cst_id").where("cst_id % 97 = 0")
    customers = raw["crm_cust_info"].collect()
    erased = {r.cst_id for r in ids.collect()}
    numbers = set(_numbers([r for r in customers if r.cst_id in erased], "cst_key"))
    assert numbers

    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:  # bronze is rewritten, silver and gold are not
        patched.setattr(erasure, "load_silver", stopped)
        with pytest.raises(RuntimeError):
            erasure.erase_customers(warehouse, ids, R.REPORT_AS_OF)
    again = erasure.erase_customers(warehouse, ids, R.REPORT_AS_OF).collect()
    assert all((r.rows_removed, r.rows_cleared) == (0, 0) and r.rows_before == r.rows_after for r in again)

    kept = warehouse.read("bronze", "crm_cust_info").collect()
    gone = [r for r in customers if r.cst_id in erased or (r.cst_id is None and _numbers([r], "cst_key")[0] in numbers)]
    assert len(kept) == len(customers) - len(gone)
    for table, clean in (("erp_cust_az12", R.strip_prefix("cid")), ("erp_loc_a101", R.strip_separators("cid"))):
        cleaned = lambda df: _numbers(df.select(clean.alias("cid")).collect(), "cid")
        assert sorted(cleaned(warehouse.read("bronze", table))) == sorted(n for n in cleaned(raw[table]) if n not in numbers)
    sales = warehouse.read("bronze", "crm_sales_details", BRONZE["crm_sales_details"])
    expected = raw["crm_sales_details"].withColumn("sls_cust_id", F.when(~F.col("sls_cust_id").isin(*erased), F.col("sls_cust_id")))
    assert sales.exceptAll(expected).isEmpty() and sales.count() == expected.count()
    assert _yearly(warehouse) == before
    assert warehouse.read("gold", "dim_customers").where(F.col("customer_id").isin(*erased)).isEmpty()


def test_changes_are_counted_per_table(spark, scratch_dir):
    folder = data_dir("sf0.001")
    first, second = (R.erase_customers(spark, folder, warehouse=scratch_dir).collect() for _ in range(2))
    cleared = R.bronze(spark, folder, "crm_sales_details").where("sls_cust_id % 97 = 0").count()
    assert {r.table_name: r.rows_cleared for r in first}["crm_sales_details"] == cleared > 0
    assert all(r.rows_after == r.rows_before - r.rows_removed for r in first)
    assert all((r.rows_removed, r.rows_cleared) == (0, 0) for r in second)
