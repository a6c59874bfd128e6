"""Mergeable summaries within their stated errors: distinct customers at any level, and order values."""

from collections import defaultdict
from itertools import combinations

import numpy as np
from conftest import data_dir

from strata.plans import reports as R
from strata.plans import sales_reports as B


def test_customers_by_level_are_close_to_exact_counts(spark):
    folder = data_dir("sf0.01")
    fact, products, customers = (df.toPandas() for df in R._star(spark, folder, R.REPORT_AS_OF))
    sold = fact[fact.customer_key.notna()].merge(products[["product_key", "category"]], "left", "product_key").merge(
        customers[["customer_key", "country", "customer_id"]], "left", "customer_key"
    )
    sold["order_year"] = [d.year if d else None for d in sold.order_date]
    exact = defaultdict(set)
    values = sold[[*B.LEVELS, "customer_id"]].astype(object).where(sold[[*B.LEVELS, "customer_id"]].notna(), None)
    for *cell, customer in values.itertuples(index=False):
        for size in range(4):
            for names in combinations(range(3), size):
                exact[tuple(cell[i] if i in names else None for i in range(3)), names].add(customer)
    found = R.customers_by_level(spark, folder).collect()
    names_of = {r.level: tuple(B.LEVELS.index(n) for n in r.level.split("+") if n != "all") for r in found}
    assert len(found) == len(exact)
    for r in found:
        true = len(exact[(r.category, r.country, r.order_year), names_of[r.level]])
        assert abs(r.customers - true) <= max(1, 0.05 * true)


def test_order_values_split_the_orders_as_asked(spark):
    # Made-up orders of two customers in Germany, one of them also in France, and an unknown one.
    rows = [(f"o{i}", 1 + i % 3 if i % 3 < 2 else 9, (i * 37) % 1000) for i in range(900)]
    sales = spark.createDataFrame([*rows, ("O0 ", 1, 5), ("none", 1, None), ("x", None, 7)], "sls_ord_num string, sls_cust_id long, sls_sales int")
    customers = spark.createDataFrame([(1, "CX1"), (2, "cx2 ")], "cst_id long, cst_key string")
    homes = spark.createDataFrame([("CX1", "Germany"), ("CX2", "Germany"), ("cx1", "France"), ("CX2", "Germany")], "cid string, cntry string")
    found = {r.country: r for r in B.order_values_by_country(sales, customers, homes).collect()}
    amounts = {1: [v + 5 * (o == "o0") for o, c, v in rows if c == 1], 2: [v for _, c, v in rows if c == 2], 9: [v for _, c, v in rows if c == 9]}
    expected = {"Germany": amounts[1] + amounts[2], "France": amounts[1], None: amounts[9]}
    assert {c: r.orders for c, r in found.items()} == {c: len(v) for c, v in expected.items()}
    for country, row in found.items():
        for share, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            orders = np.array(expected[country])
            assert (orders < value).mean() <= share + 0.01 and (orders <= value).mean() >= share - 0.01
