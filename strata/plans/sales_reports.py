"""Sales reports for the business: months, customers, products, baskets, reorder cycles.

Inputs are silver tables unless a function says otherwise.  Order and product
numbers are compared on ``fold_key``.  Rankings over all customers or products
use running totals per value range, so no task ever sorts everything.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.config import checkpointed, stored, tasks_for
from strata.functions.cleanse import fold_key, parse_int_date, repair_amount
from strata.operators.history import previous_version_values
from strata.operators.joins import lookup_chain, lookup_join
from strata.operators.totals import totals_before


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Orders, customers, quantity and amount per month of the order date.

    ``year_to_date`` is the amount of the calendar year up to and including the
    month, ``year_before`` that of the same month one year earlier.  Sales without
    an order date form one row with a NULL month and neither of the two.
    """
    months = sales.groupBy(F.trunc("sls_order_date", "month").alias("month")).agg(
        F.count_distinct(fold_key("sls_ord_num")).alias("orders"),
        F.count_distinct("sls_cust_id").alias("customers"),
        F.sum("sls_quantity").alias("quantity"),
        F.sum("sls_sales").alias("sales_amount"),
    )
    year = F.year("month")
    so_far = Window.partitionBy(year).orderBy("month")
    last_year = Window.partitionBy(F.month("month")).orderBy(year).rangeBetween(-1, -1)
    dated = F.col("month").isNotNull()
    return months.select(
        "*",
        F.when(dated, F.sum("sales_amount").over(so_far)).alias("year_to_date"),
        F.when(dated, F.first("sales_amount").over(last_year)).alias("year_before"),
    )


def _fifth(customers: DataFrame, value: str) -> Column:
    """Score 1 to 5 of ``value``: 1 plus the whole part of 5 x (share of strictly lower rows)."""
    counts = customers.groupBy(value).agg(F.count(F.lit(1)).alias("rows"))
    ranked, totals = totals_before(counts, value, ["rows"])
    score = F.expr(f"1 + 5 * rows_before div {max(totals['rows'], 1)}")
    # At most five rows: the lowest value of each score.
    lowest = {r["score"]: r["low"] for r in ranked.groupBy(score.alias("score")).agg(F.min(value).alias("low")).collect()}
    reached = [F.when(F.col(value) >= F.lit(low), s) for s, low in sorted(lowest.items(), reverse=True) if low is not None]
    return F.coalesce(*reached, F.lit(1)).cast("int")


def customer_scores(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Every customer with last order date, orders, amount and three scores from 1 to 5.

    The scores rank customers with sales by how recently, how often and for how
    much they bought; equal values score equally.  Customers without sales have
    no scores.
    """
    bought = sales.where(F.col("sls_cust_id").isNotNull()).groupBy("sls_cust_id").agg(
        F.max("sls_order_date").alias("last_order_date"),
        F.count_distinct(fold_key("sls_ord_num")).alias("orders"),
        F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("sales_amount"),
    )
    ids = customers.select(F.col("cst_id").alias("customer_id"))
    # One row per id on both sides.
    known = checkpointed(ids.join(bought, F.col("customer_id") == F.col("sls_cust_id"), "left"))
    buyers = known.where("sls_cust_id is not null")
    scores = {
        "recency_score": _fifth(buyers, "last_order_date"),
        "frequency_score": _fifth(buyers, "orders"),
        "monetary_score": _fifth(buyers, "sales_amount"),
    }
    return known.select(
        "customer_id",
        "last_order_date",
        F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("sales_amount", F.lit(0)).alias("sales_amount"),
        *[F.when(F.col("sls_cust_id").isNotNull(), score).alias(name) for name, score in scores.items()],
    )


def product_ranking(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Sales, buyers, rank and cumulative revenue share per product number.

    Covers numbers of the catalog and of sales lines.  ``cumulative_share`` is
    the amount of all products that sell at least as much, over the amount of all.
    """
    catalog = products.select(fold_key("prd_key").alias("_number")).where("_number is not null").distinct()
    sold = sales.select(fold_key("sls_prd_key").alias("product_number"), "*").where("product_number is not null")
    # Orders and buyers are told apart in separate steps, each spread over as many tasks as there
    # are lines for: in one step every line would count three times, all in one task's memory.
    tasks = tasks_for(sales.count())
    per_order = (
        sold.select("product_number", fold_key("sls_ord_num").alias("_order"), "sls_quantity", "sls_sales", "sls_order_date")
        .repartition(tasks, "product_number", "_order")
        .groupBy("product_number", "_order")
        .agg(F.sum("sls_quantity").alias("_quantity"), F.sum("sls_sales").alias("_amount"), F.max("sls_order_date").alias("_last"))
    )
    orders = per_order.groupBy("product_number").agg(
        F.count("_order").alias("orders"),
        F.sum("_quantity").alias("quantity"),
        F.sum("_amount").alias("sales_amount"),
        F.max("_last").alias("last_order_date"),
    )
    buyers = (
        sold.where("sls_cust_id is not null").select(F.col("product_number").alias("_bought"), "sls_cust_id")
        .repartition(tasks, "_bought", "sls_cust_id").distinct()
        .groupBy("_bought").agg(F.count(F.lit(1)).alias("customers"))
    )
    per_product = orders.join(buyers, F.col("product_number") == F.col("_bought"), "left")
    every = checkpointed(per_product.join(catalog, F.col("product_number") == F.col("_number"), "full").select(
        F.coalesce("product_number", "_number").alias("product_number"),
        F.col("_number").isNotNull().alias("in_catalog"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("orders", "customers", "quantity", "sales_amount")],
        "last_order_date",
    ))
    amounts = every.groupBy(F.col("sales_amount").alias("_amount")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("sales_amount").alias("revenue")
    )
    ranked, totals = totals_before(amounts, "_amount", ["rows", "revenue"])
    share = F.lit(None).cast("double")
    if totals["revenue"]:
        share = (F.lit(totals["revenue"]) - F.col("revenue_before")) / F.lit(totals["revenue"])
    ranks = ranked.select(
        "_amount",
        (F.lit(totals["rows"] + 1) - F.col("rows_before") - F.col("rows")).cast("long").alias("sales_rank"),
        share.alias("cumulative_share"),
    )
    return lookup_join(every, ranks, [F.col("sales_amount")], [F.col("_amount")]).drop("_amount")


def products_bought_together(raw_sales: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than by chance.

    An order holds each product once.  ``lift`` is 1 where two products meet as
    often as independent purchases would.
    """
    baskets = checkpointed(raw_sales.select(
        fold_key("sls_ord_num").alias("_order"), fold_key("sls_prd_key").alias("_product")
    ).where("_product is not null").distinct())
    orders = baskets.agg(F.count_distinct("_order")).first()[0]
    per_product = checkpointed(baskets.groupBy("_product").agg(F.count(F.lit(1)).alias("_orders")))
    first = baskets.select("_order", F.col("_product").alias("product_a"))
    second = baskets.select("_order", F.col("_product").alias("product_b"))
    shared = first.join(second, "_order").where("product_a < product_b")
    pairs = checkpointed(shared.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    counts = [
        (per_product.select(F.col("_product").alias(f"_{side}"), F.col("_orders").alias(f"orders_{side}")),
         F.col(f"product_{side}"), F.col(f"_{side}"))
        for side in ("a", "b")
    ]
    pairs = lookup_chain(pairs, counts).drop("_a", "_b")
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select("*", (F.col("orders_together") * F.lit(float(orders)) / chance).alias("lift"))


def reorder_intervals(sales: DataFrame) -> DataFrame:
    """Days between a customer's consecutive orders, summarized per year of the later order.

    An order's date is the earliest on its lines; orders without a customer or
    without any date are left out.
    """
    orders = (
        sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_date").isNotNull())
        .groupBy("sls_cust_id", fold_key("sls_ord_num").alias("_order"))
        .agg(F.min("sls_order_date").alias("_date"))
    )
    paired = previous_version_values(orders, ["sls_cust_id"], "_date", "_date", "_before", ["_order"])
    gaps = paired.where("_before is not null").select(
        "sls_cust_id", F.year("_date").alias("order_year"), F.datediff("_date", "_before").alias("_days")
    )
    return gaps.groupBy("order_year").agg(
        F.count_distinct("sls_cust_id").alias("customers"),
        F.count(F.lit(1)).alias("intervals"),
        F.min("_days").alias("min_days"),
        F.max("_days").alias("max_days"),
        F.avg("_days").alias("average_days"),
        F.median("_days").alias("median_days"),  # keeps one count per distinct number of days
    )


def sales_reconciliation(raw_sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Lines and amounts per order year in raw sales, silver sales and the sales fact.

    ``repeated_lines`` are raw lines beyond the first of each set of equal ones.
    """
    distinct = raw_sales.groupBy(*raw_sales.columns).agg(F.count(F.lit(1)).alias("_n"))
    repaired = repair_amount("sls_sales", "sls_quantity", "sls_price")
    none = F.lit(None).cast("long")
    lines = distinct.groupBy(F.year(parse_int_date("sls_order_date", strict=False)).alias("order_year")).agg(
        F.sum("_n").alias("sales_lines"),
        F.sum(F.col("_n") - 1).alias("repeated_lines"),
        none.alias("fact_rows"),
        F.sum(F.col("_n") * F.col("sls_sales")).alias("raw_amount"),
        F.sum(F.col("_n") * repaired).alias("silver_amount"),
        none.alias("fact_amount"),
    )
    facts = fact.groupBy(F.year("order_date").alias("order_year")).agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("sales_amount").alias("fact_amount")
    )
    return lines.unionByName(facts, allowMissingColumns=True).groupBy("order_year").agg(
        *[F.sum(c).alias(c) for c in lines.columns[1:]]
    )


#: What customers are counted by.
LEVELS = ("category", "country", "order_year")


def customer_sketches(fact: DataFrame, products: DataFrame, customers: DataFrame, log2_size: int = 14) -> DataFrame:
    """A sketch of the distinct customers per category, country and order year of the star.

    Distinct counts can't be added up, but these sketches can be merged for any total, within
    about 1 % of the true number; a sketch takes at most ``2**log2_size`` bytes.  Repeated sales are
    dropped before the joins.  Sales without a customer are left out.
    """
    sold = stored(fact.where("customer_key is not null").select("product_key", "customer_key", F.year("order_date").alias("order_year")).distinct())
    lookups = [
        (products.select(F.col("product_key").alias("_product"), "category"), F.col("product_key"), F.col("_product")),
        (customers.select(F.col("customer_key").alias("_customer"), "country", "customer_id"), F.col("customer_key"), F.col("_customer")),
    ]
    named = lookup_chain(sold, lookups).select(*LEVELS, "customer_id")
    tasks = tasks_for(sold.count())
    if tasks > 1:
        # A task that meets many groups keeps its rows in memory, so the tasks follow the number of sales.
        named = named.repartition(tasks, *named.columns).distinct()
    return named.groupBy(*LEVELS).agg(F.hll_sketch_agg("customer_id", log2_size).alias("sketch"))


def customers_by_level(sketches: DataFrame) -> DataFrame:
    """Distinct customers for every subset of ``LEVELS``, from the sketches of the finest level alone."""
    def counted(names: tuple[str, ...]) -> DataFrame:
        number = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers")
        values = [F.col(c) if c in names else F.lit(None).cast(sketches.schema[c].dataType).alias(c) for c in LEVELS]
        return sketches.groupBy(*names).agg(number).select(F.lit("+".join(names) or "all").alias("level"), *values, "customers")

    subsets = [names for size in range(len(LEVELS) + 1) for names in combinations(LEVELS, size)]
    every = reduce(DataFrame.unionByName, [counted(names) for names in subsets])
    # Without any sale there is no total either.
    return every.where("customers is not null")


def order_values_by_country(sales: DataFrame, customers: DataFrame, locations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Orders per customer country, and the values below which 50, 90 and 99 % of them lie.

    An order counts once in each country of its customer.  The quantiles come from mergeable
    summaries, so no task sorts a country; their rank is off by at most ``1 / accuracy`` of the orders.
    """
    orders = sales.where("sls_cust_id is not null").groupBy("sls_cust_id", fold_key("sls_ord_num").alias("_order")).agg(
        F.sum("sls_sales").alias("_value")
    ).where("_value is not null")
    places = locations.select(fold_key("cid").alias("_cid"), F.col("cntry").alias("country")).distinct()
    living = lookup_join(customers.select(F.col("cst_id").alias("_id"), fold_key("cst_key").alias("_number")), places, [F.col("_number")], [F.col("_cid")])
    homes = living.select("_id", "country").distinct()
    placed = lookup_join(orders, homes, [F.col("sls_cust_id")], [F.col("_id")])
    marks = F.percentile_approx(F.col("_value").cast("double"), [0.5, 0.9, 0.99], accuracy)
    found = placed.groupBy("country").agg(F.count(F.lit(1)).alias("orders"), marks.alias("_marks"))
    return found.select("country", "orders", *[F.col("_marks")[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])])
