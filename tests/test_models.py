"""Silver and gold models on small rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from strata.operators import quality as Q
from strata.plans import gold as G
from strata.plans import silver as S
from strata.schemas import BRONZE

AS_OF = "2026-01-01 00:00:00"


def _df(spark, table, rows):
    return spark.createDataFrame(rows, BRONZE[table])


def _products(spark):
    # Made-up products: one product number under two category prefixes.
    return _df(spark, "crm_prd_info", [
        (1, "AB-CD-X", "x one", 5, "R", dt.date(2020, 1, 1), None),
        (2, "EF-GH-X", "x two", 6, "M", dt.date(2021, 1, 1), None),
        (3, "AB-CD-Y", "y old", None, "s ", dt.date(2019, 1, 1), dt.date(2018, 1, 1)),
        (4, "AB-CD-Y", "y new", -2, None, dt.date(2022, 1, 1), None),
    ])


def _categories(spark):
    return _df(spark, "erp_px_cat_g1v2", [("AB_CD", "Cat", "Sub", "Yes")])


def test_same_product_number_under_two_prefixes(spark):
    products = S.silver_products(_products(spark), AS_OF)
    silver_rows = {r["prd_id"]: r for r in products.collect()}
    assert silver_rows[1]["prd_end_date"] is None and silver_rows[2]["prd_end_date"] is None
    assert silver_rows[3]["prd_end_date"] == dt.date(2021, 12, 31)
    assert silver_rows[3]["prd_cost"] == 0 and silver_rows[4]["prd_cost"] == -2
    assert silver_rows[3]["prd_line"] == "Other Sales" and silver_rows[4]["prd_line"] == "Unknown"

    dim = G.dim_products(products, S.silver_categories(_categories(spark), AS_OF))
    rows = dim.orderBy("product_key").collect()
    assert [r["product_number"] for r in rows] == ["X", "X", "Y"]
    assert [r["product_key"] for r in rows] == [1, 2, 3]
    assert [r["category"] for r in rows] == ["Cat", None, "Cat"]

    fanout = Q.check_join_fanout(dim, F.upper(F.rtrim("product_number"))).collect()
    assert [(r["key_value"], r["row_count"]) for r in fanout] == [("X", 2)]

    sales = S.silver_sales(_df(spark, "crm_sales_details", [
        ("SO1", "x ", 7, 20240101, None, None, 10, 1, 10),
        ("SO2", "Z", None, 20240102, None, None, 5, 1, 5),
    ]), AS_OF)
    customers = spark.createDataFrame([(1, 7)], "customer_key long, customer_id long")
    fact = G.fact_sales(sales, dim, customers).collect()
    by_order = sorted((r["order_number"], r["product_key"], r["customer_key"]) for r in fact)
    assert by_order == [("SO1", 1, 1), ("SO1", 2, 1), ("SO2", None, None)]


def test_customer_dimension_erp_matches(spark):
    # Made-up customers: 10 has two ERP demographics rows, 11 no location row.
    customers = S.silver_customers(_df(spark, "crm_cust_info", [
        (10, "CX10", " Ann ", "Lee", "m", "Unknown", dt.date(2020, 1, 1)),
        (10, "CX10", "Old", "Lee", "S", "F", None),
        (11, "CX11", "Bo", "Kim", None, "M", dt.date(2021, 1, 1)),
        (None, "CX12", "No", "Id", "M", "M", dt.date(2021, 1, 1)),
    ]), AS_OF)
    demographics = S.silver_demographics(_df(spark, "erp_cust_az12", [
        ("NASCX10", dt.date(1990, 1, 1), "Female"),
        ("cx10 ", dt.date(1991, 1, 1), "M"),
        ("CX11", dt.date(2999, 1, 1), None),
    ]), AS_OF)
    locations = S.silver_locations(_df(spark, "erp_loc_a101", [("CX-10", " de")]), AS_OF)
    rows = G.dim_customers(customers, demographics, locations).orderBy("customer_key").collect()
    assert [r["customer_key"] for r in rows] == [1, 2, 3]
    ten = [r for r in rows if r["customer_id"] == 10]
    assert len(ten) == 2
    assert {(r["gender"], r["birth_date"]) for r in ten} == {("Female", dt.date(1990, 1, 1)),
                                                            ("Male", dt.date(1991, 1, 1))}
    assert all(r["country"] == "Germany" and r["first_name"] == "Ann" for r in ten)
    assert all(r["marital_status"] == "Married" for r in ten)
    eleven = [r for r in rows if r["customer_id"] == 11][0]
    assert eleven["country"] is None and eleven["birth_date"] is None
    assert eleven["gender"] == "Male" and eleven["marital_status"] == "Unknown"


def test_fact_keeps_every_sales_line_with_unique_dimension_keys(spark):
    sales = spark.range(5000).select(
        F.concat(F.lit("SO"), F.col("id").cast("string")).alias("sls_ord_num"),
        F.concat(F.lit("P"), (F.col("id") % 37).cast("string")).alias("sls_prd_key"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 101).cast("long").alias("sls_cust_id"),
        F.lit(20240101).alias("sls_order_date"),
        F.lit(None).cast("date").alias("sls_ship_date"),
        F.lit(None).cast("date").alias("sls_due_date"),
        F.lit(10).alias("sls_sales"), F.lit(1).alias("sls_quantity"), F.lit(10).alias("sls_price"),
    )
    silver = S.silver_sales(sales, AS_OF)
    products = spark.range(30).select(
        (F.col("id") + 1).alias("product_key"), F.concat(F.lit("P"), F.col("id").cast("string")).alias("product_number")
    )
    customers = spark.range(90).select((F.col("id") + 1).alias("customer_key"), F.col("id").alias("customer_id"))
    fact = G.fact_sales(silver, products, customers)
    assert fact.count() == 5000
    assert fact.where(F.col("product_key").isNull()).count() == sales.where(
        (F.col("id") % 37) >= 30).count()


def test_each_line_is_costed_once_at_its_order_date(spark):
    versions = spark.createDataFrame(
        [(1, "A", None, dt.date(2020, 12, 31), 5), (2, "A", dt.date(2021, 1, 1), None, 7), (3, "A", dt.date(2021, 1, 1), None, 8)],
        "prd_id long, prd_key string, prd_start_date date, prd_end_date date, prd_cost int",
    )
    days = {"old": dt.date(2019, 5, 1), "new": dt.date(2022, 5, 1), "none": None}
    lines = [(k, "a ", d, 2, 30) for k, d in days.items()] + [("orphan", "B", days["new"], 1, 9)]
    sales = spark.createDataFrame(
        lines, "sls_ord_num string, sls_prd_key string, sls_order_date date, sls_quantity int, sls_sales int"
    )
    found = sorted((r.order_number, r.version_id, r.line_cost, r.margin) for r in G.sales_cost_at_order_date(sales, versions).collect())
    assert found == [("new", 3, 16, 14), ("none", None, None, None), ("old", 1, 10, 20), ("orphan", None, None, None)]
