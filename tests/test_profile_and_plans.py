"""Approximate cardinality accuracy, quality report shapes, and plan properties."""

import contextlib
import io

from conftest import data_dir
from pyspark.sql import functions as F

from strata.operators import quality as Q
from strata.plans import reports as R


def test_approx_key_cardinality_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = {(r["table_name"], r["column_name"]): r for r in R.approx_key_cardinality(spark, folder).collect()}
    assert len(got) == 8
    for (table, col), row in got.items():
        df = R.bronze(spark, folder, table)
        exact = df.select(col).where(F.col(col).isNotNull()).distinct().count()
        assert row["row_count"] == df.count()
        assert abs(row["approx_distinct"] - exact) <= 0.05 * exact, (table, col, row, exact)


def _plan(df) -> str:
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_map_only_silver_models_do_not_shuffle(spark):
    folder = data_dir("sf0.001")
    for name in ("silver_sales", "silver_demographics", "silver_locations", "silver_categories"):
        plan = _plan(getattr(R, name)(spark, folder))
        assert "Exchange" not in plan, name


def test_no_python_functions_in_plans(spark):
    folder = data_dir("sf0.001")
    for name in ("fact_sales", "sales_by_category_year", "silver_customers", "silver_products",
                 "orphan_references", "typed_sales_from_file"):
        plan = _plan(getattr(R, name)(spark, folder))
        for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
            assert marker not in plan, (name, marker)


def test_scans_prune_columns_and_push_filters(spark):
    folder = data_dir("sf0.001")
    plan = _plan(R.invalid_order_dates(spark, folder))
    assert "ReadSchema: struct<sls_ord_num:string,sls_order_date:int>" in plan
    plan = _plan(R.typed_sales_from_file(spark, folder))
    assert "PushedFilters: [IsNotNull(file_name), EqualTo(file_name,sales_details.csv)" in plan


def test_quality_reports_fire_on_raw_data(spark):
    folder = data_dir("sf0.01")
    rows = R.silver_quality_checks(spark, folder).collect()
    bronze_failures = {(r["table_name"], r["check"]) for r in rows if r["stage"] == "bronze" and r["passed"] is False}
    assert ("crm_cust_info", "primary_key") in bronze_failures
    assert ("crm_sales_details", "invalid_order_dates") in bronze_failures
    silver = {(r["table_name"], r["check"]): r for r in rows if r["stage"] == "silver"}
    assert silver[("crm_cust_info", "primary_key")]["passed"] is True
    # The one-pass summary agrees with the individual checks.
    by_key = {(r["stage"], r["table_name"], r["check"]): r["violations"] for r in rows}
    sales = R.bronze(spark, folder, "crm_sales_details")
    assert by_key[("bronze", "crm_sales_details", "invalid_order_dates")] == \
        R.invalid_order_dates(spark, folder).count()
    assert by_key[("bronze", "crm_sales_details", "amounts")] == \
        Q.check_amounts(sales, "sls_sales", "sls_quantity", "sls_price").count()
    assert by_key[("silver", "crm_sales_details", "date_order")] == R.date_order_violations(spark, folder).count()
    cust = R.bronze(spark, folder, "crm_cust_info")
    assert by_key[("bronze", "crm_cust_info", "primary_key")] == Q.check_primary_key(cust, "cst_id").count()
    assert by_key[("bronze", "crm_cust_info", "domain_cst_gender")] == \
        cust.select("cst_gender").distinct().count()
    assert by_key[("bronze", "crm_cust_info", "untrimmed_cst_firstname")] == \
        Q.check_whitespace(cust, ["cst_firstname"]).count()
    demo = R.bronze(spark, folder, "erp_cust_az12")
    assert by_key[("bronze", "erp_cust_az12", "primary_key")] == Q.check_primary_key(demo, "cid").count()
    prd = R.bronze(spark, folder, "crm_prd_info")
    assert by_key[("bronze", "crm_prd_info", "negative_or_missing_cost")] == Q.check_non_negative(prd, "prd_cost").count()
    gold = {r["check"]: r for r in R.gold_quality_checks(spark, folder).collect()}
    assert gold["missing_dimension"]["violations"] > 0
