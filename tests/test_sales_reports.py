"""Sales reports on small made-up tables with worked-out results: repeated keys, NULLs, orphans."""

from datetime import date

import pytest
from conftest import data_dir

from strata import config
from strata.operators import joins
from strata.plans import gold as G
from strata.plans import reports as R
from strata.plans import sales_reports as B
from strata.schemas import GOLD, SILVER


def _frame(spark, table, names, rows):
    schema = SILVER.get(table) or GOLD[table]
    return spark.createDataFrame([tuple(dict(zip(names, r)).get(c) for c in schema.names) for r in rows], schema)


@pytest.fixture()
def sales(spark):
    names = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_date", "sls_quantity", "sls_sales"]
    return _frame(spark, "crm_sales_details", names, [
        ("o1", "tent", 1, date(2024, 1, 5), 1, 100),
        ("O1 ", "TENT ", 1, date(2024, 1, 5), 1, 100),
        ("o2", "rope", 2, date(2024, 3, 1), 2, 10),
        ("o3", "rope", 1, date(2025, 1, 4), None, None),
        ("o4", "gone", 9, None, 1, 7),
        ("o5", None, None, date(2025, 1, 9), 1, 1),
    ])


def test_star_reports_count_repeated_keys(spark, sales):
    products = _frame(spark, "crm_prd_info", ["prd_id", "cat_id", "prd_key"], [(1, "T", "TENT"), (2, "R", "rope"), (3, "T", "rope")])
    categories = _frame(spark, "erp_px_cat_g1v2", ["id", "cat"], [("T", "Tents"), ("R", "Ropes")])
    customers = spark.createDataFrame([(1, "DE"), (1, "FR"), (2, None), (None, "US")], "cst_id long, erp_country string")
    by_category = G.sales_by_category_year(sales, products, categories, customers).collect()
    assert {tuple(r) for r in by_category} == {
        ("Tents", 2024, 5, 6, 410), ("Ropes", 2024, 1, 2, 10), ("Tents", 2025, 2, None, None),
        ("Ropes", 2025, 2, None, None), (None, None, 1, 1, 7), (None, 2025, 1, 1, 1),
    }
    by_country = G.sales_by_country_year(sales, products, categories, customers).collect()
    assert {tuple(r) for r in by_country} == {
        ("DE", 2024, 2, 2, 200), ("FR", 2024, 2, 2, 200), (None, 2024, 2, 4, 20), ("DE", 2025, 2, None, None),
        ("FR", 2025, 2, None, None), (None, None, 1, 1, 7), (None, 2025, 1, 1, 1),
    }


def test_early_shipments_are_counted_apart(spark):
    fact = _frame(spark, "fact_sales", ["product_key", "order_date", "shipping_date"], [
        (1, date(2024, 1, 10), date(2024, 1, 13)), (1, date(2024, 1, 10), date(2024, 1, 1)),
        (1, date(2024, 1, 10), date(2024, 1, 20)), (1, None, date(2024, 1, 1)), (None, date(2024, 1, 2), date(2024, 1, 1)),
    ])
    products = _frame(spark, "dim_products", ["product_key", "category"], [(1, "Tents")])
    found = {tuple(r) for r in G.shipping_delay_by_category(fact, products).collect()}
    assert found == {("Tents", 3, 13, 10, 1, 1), (None, 1, None, None, 0, 1)}


def test_months_intervals_and_scores(spark, sales):
    months = {r["month"]: tuple(r)[1:] for r in B.monthly_sales(sales).collect()}
    assert months == {
        date(2024, 1, 1): (1, 1, 2, 200, 200, None), date(2024, 3, 1): (1, 1, 2, 10, 210, None),
        date(2025, 1, 1): (2, 1, 1, 1, 1, 200), None: (1, 1, 1, 7, None, None),
    }
    assert [tuple(r) for r in B.reorder_intervals(sales).collect()] == [(2025, 1, 1, 365, 365, 365.0, 365.0)]
    customers = _frame(spark, "crm_cust_info", ["cst_id"], [(1,), (2,), (3,)])
    scores = {tuple(r) for r in B.customer_scores(customers, sales).collect()}
    assert scores == {(1, date(2025, 1, 4), 2, 200, 3, 3, 3), (2, date(2024, 3, 1), 1, 10, 1, 1, 1), (3, None, 0, 0, None, None, None)}


def test_hot_keys_are_counted_once_per_chain(spark, monkeypatch):
    counted = []
    count = joins.hot_keys
    monkeypatch.setattr(joins, "hot_keys", lambda df, keys, rows: counted.append(df.columns) or count(df, keys, rows))
    spark.conf.set("strata.join.broadcastMaxRows", "5")
    try:
        fact = R.fact_sales(spark, data_dir("sf0.001"))
    finally:
        spark.conf.unset("strata.join.broadcastMaxRows")
    assert sum("sls_ord_num" in columns for columns in counted) == 1
    plan = fact._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sls_ord_num") and plan.count("Relation [sls_ord_num") == 1


def test_products_are_ranked_by_bounded_tasks(spark, sales, monkeypatch):
    plans = []
    keep = B.checkpointed
    monkeypatch.setattr(config, "TASK_ROWS", 2)
    monkeypatch.setattr(B, "checkpointed", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or keep(df))
    products = _frame(spark, "crm_prd_info", ["prd_id", "prd_key"], [(1, "TENT"), (2, "rope "), (3, "lamp")])
    found = {r.product_number: tuple(r)[1:8] for r in B.product_ranking(products, sales).collect()}
    assert found == {
        "TENT": (True, 1, 1, 2, 200, date(2024, 1, 5), 1), "ROPE": (True, 2, 2, 2, 10, date(2025, 1, 4), 2),
        "GONE": (False, 1, 1, 1, 7, None, 3), "LAMP": (True, 0, 0, 0, 0, None, 4),
    }
    assert "Expand" not in plans[0] and plans[0].count("RepartitionByExpression") == 2


def test_customers_are_joined_once_for_the_checks_of_the_star(spark, monkeypatch):
    joined = []
    join = G.customers_with_erp
    monkeypatch.setattr(G, "customers_with_erp", lambda *args: joined.append(1) or join(*args))
    assert R.gold_quality_checks(spark, data_dir("sf0.001")).count() == 4
    assert len(joined) == 2  # for the checks, and for the dimension


def test_customers_are_sketched_by_bounded_tasks(spark, monkeypatch):
    monkeypatch.setattr(config, "TASK_ROWS", 10)
    fact = _frame(spark, "fact_sales", ["product_key", "customer_key", "order_date"], [(1 + i % 2, 1 + i % 20, date(2024, 1, 1)) for i in range(80)])
    products = _frame(spark, "dim_products", ["product_key", "category"], [(1, "Tents"), (2, "Ropes")])
    customers = _frame(spark, "dim_customers", ["customer_key", "customer_id", "country"], [(i, i, "Germany") for i in range(1, 21)])
    sketches = B.customer_sketches(fact, products, customers)
    assert "RepartitionByExpression" in sketches._jdf.queryExecution().optimizedPlan().toString()
    found = {(r.level, r.category): r.customers for r in B.customers_by_level(sketches).collect()}
    assert (found["all", None], found["category", "Tents"], found["category", "Ropes"]) == (20, 10, 10)
