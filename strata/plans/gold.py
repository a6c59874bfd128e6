"""Gold models: the customer and product dimensions and the sales fact.

Inputs are silver DataFrames.  Text keys from different systems are matched on
``fold_key`` (case and trailing spaces ignored).  Nothing is deduplicated: a key
repeated in a lookup repeats the rows that join to it, as the quality checks
report.  Surrogate keys are assigned by ``with_surrogate_key`` (range
partitioned, never a single-task sort) and are ``long``.  Every join to a
lookup goes through ``lookup_join``, which broadcasts only a lookup of checked
size and otherwise shuffles, spreading the large side's hot keys over salts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.config import checkpointed
from strata.functions.cleanse import fold_key, prefer_source
from strata.operators.history import current_versions
from strata.operators.joins import enrich_master, lookup_join, resolve_keys
from strata.operators.keys import with_surrogate_key
from strata.schemas import GOLD


def customers_with_erp(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Silver customers left-joined to ERP demographics and locations by customer number.

    One row per customer, matching demographics row and matching location row.
    Adds ``erp_bdate``, ``erp_gender`` and ``erp_country`` to the customer columns.
    """
    demo = demographics.select(
        F.col("cid").alias("_demo_cid"),
        F.col("bdate").alias("erp_bdate"),
        F.col("gen").alias("erp_gender"),
    )
    loc = locations.select(F.col("cid").alias("_loc_cid"), F.col("cntry").alias("erp_country"))
    joined = enrich_master(
        customers,
        [(demo, fold_key("cst_key"), fold_key("_demo_cid")),
         (loc, fold_key("cst_key"), fold_key("_loc_cid"))],
    )
    return joined.drop("_demo_cid", "_loc_cid")


def resolved_gender() -> Column:
    """CRM gender unless it is Unknown, then ERP gender, then Unknown."""
    return prefer_source(F.col("cst_gender"), F.col("erp_gender"))


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension keyed 1..n in customer-id order."""
    joined = customers_with_erp(customers, demographics, locations).select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cst_marital_status").alias("marital_status"),
        F.col("erp_country").alias("country"),
        resolved_gender().alias("gender"),
        F.col("erp_bdate").alias("birth_date"),
        F.col("cst_create_date").alias("create_date"),
    )
    keyed = with_surrogate_key(joined, [F.col("customer_id").asc_nulls_first()], "customer_key")
    return keyed.select(*GOLD["dim_customers"].names)


def products_with_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product rows left-joined to the category lookup on ``cat_id`` = ``id``.

    Adds ``cat``, ``subcat`` and ``maintenance`` (NULL when no category matches).
    """
    cats = categories.select(
        F.col("id").alias("_cat_id"), F.col("cat"), F.col("subcat"), F.col("maintenance")
    )
    return lookup_join(products, cats, [fold_key("cat_id")], [fold_key("_cat_id")]).drop("_cat_id")


def current_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with category attributes, in dimension column names."""
    current = current_versions(products.drop("dwh_create_date"), "prd_end_date")
    return products_with_category(current, categories).select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("product_cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_date").alias("start_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension keyed 1..n by start date, then product number (NULL first)."""
    rows = current_products(products, categories)
    keyed = with_surrogate_key(
        rows,
        [F.col("start_date").asc_nulls_first(), F.col("product_number").asc_nulls_first()],
        "product_key",
    )
    return keyed.select(*GOLD["dim_products"].names)


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales fact: each sales line with its product and customer surrogate keys.

    ``products`` and ``customers`` are the dimensions of the same refresh.  An
    unmatched side gives a NULL key; a repeated dimension key repeats the line.
    Only the natural and surrogate key columns of each dimension take part.
    """
    prod = products.select(fold_key("product_number").alias("_p_number"), "product_key")
    keyed = resolve_keys(
        sales,
        [(prod, fold_key("sls_prd_key"), "_p_number", "product_key"),
         (customers, F.col("sls_cust_id"), "customer_id", "customer_key")],
    )
    return keyed.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_date").alias("order_date"),
        F.col("sls_ship_date").alias("shipping_date"),
        F.col("sls_due_date").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


def _repeated(keys: DataFrame, name: str) -> DataFrame:
    """Keys in more than one row, as ``name``, with their number of rows as ``_times``."""
    counts = keys.toDF(name).where(F.col(name).isNotNull()).groupBy(name).agg(F.count(F.lit(1)).alias("_times"))
    return counts.where("_times > 1")


def _sums(lines: Column, quantity: Column, amount: Column, times: Column) -> list[Column]:
    return [
        F.sum(lines * times).cast("long").alias("lines"),
        F.sum(quantity * times).cast("long").alias("quantity"),
        F.sum(amount * times).cast("long").alias("sales_amount"),
    ]


def _times() -> Column:
    """How often a line counts after the join to the repeated keys."""
    return F.coalesce(F.col("_times"), F.lit(1))


def sales_by_category(sales: DataFrame, products: DataFrame, categories: DataFrame,
                      customers_joined: DataFrame, period: Column, name: str) -> DataFrame:
    """Lines, quantity and amount per product category and period of the order over the star.

    Equal to grouping ``fact_sales`` joined to ``dim_products``.  ``period`` is an expression
    over cleaned sales.  A line counts as
    often as its customer id has dimension rows; only ids with several need a
    join for that, a short list.  The lines are then summed per product and period
    within each task, so only those sums are shuffled and joined to the products.
    """
    repeated = _repeated(customers_joined.select("cst_id"), "_c_id")
    counted = lookup_join(sales, checkpointed(repeated), [F.col("sls_cust_id")], [F.col("_c_id")])
    groups = checkpointed(counted.groupBy(fold_key("sls_prd_key").alias("_pk"), period.alias(name)).agg(
        *_sums(F.lit(1), F.col("sls_quantity"), F.col("sls_sales"), _times())
    ))
    prod = current_products(products, categories).select(fold_key("product_number").alias("_p_number"), "category")
    joined = lookup_join(groups, checkpointed(prod), [F.col("_pk")], [F.col("_p_number")])
    return joined.groupBy("category", name).agg(
        *_sums(F.col("lines"), F.col("quantity"), F.col("sales_amount"), F.lit(1))
    )


def sales_by_category_year(sales: DataFrame, products: DataFrame, categories: DataFrame,
                           customers_joined: DataFrame) -> DataFrame:
    """Lines, quantity and amount per product category and order year over the star."""
    return sales_by_category(sales, products, categories, customers_joined, F.year("sls_order_date"), "order_year")


def sales_by_country_year(sales: DataFrame, products: DataFrame, categories: DataFrame,
                          customers_joined: DataFrame) -> DataFrame:
    """Lines, quantity and amount per customer country and order year over the star.

    Equal to grouping ``fact_sales`` joined to ``dim_customers`` by country.  As in
    ``sales_by_category_year``, a line first counts as often as its product has
    dimension rows; lines are then summed per customer and year.
    """
    numbers = current_products(products, categories).select(fold_key("product_number"))
    counted = lookup_join(sales, checkpointed(_repeated(numbers, "_p_number")), [fold_key("sls_prd_key")], [F.col("_p_number")])
    groups = checkpointed(counted.groupBy("sls_cust_id", F.year("sls_order_date").alias("order_year")).agg(
        *_sums(F.lit(1), F.col("sls_quantity"), F.col("sls_sales"), _times())
    ))
    countries = checkpointed(customers_joined.select(F.col("cst_id").alias("_c_id"), F.col("erp_country").alias("country")))
    joined = lookup_join(groups, countries, [F.col("sls_cust_id")], [F.col("_c_id")])
    return joined.groupBy("country", "order_year").agg(
        *_sums(F.col("lines"), F.col("quantity"), F.col("sales_amount"), F.lit(1))
    )


def shipping_delay_by_category(fact: DataFrame, products: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Days from order to shipment per product category, over the star.

    For fact rows with both dates: lines, total and longest delay in days, and
    lines shipped more than ``late_after_days`` days after the order.  Lines
    shipped before their order date are data errors: ``early_lines`` counts them,
    and they add nothing to the delays.  Lines whose product has no category, or
    no product, form the NULL category.
    """
    cats = products.select(F.col("product_key").alias("_pkey"), "category")
    dated = fact.where(F.col("order_date").isNotNull() & F.col("shipping_date").isNotNull()).select(
        "product_key", F.datediff("shipping_date", "order_date").alias("_days")
    )
    joined = lookup_join(dated, cats, [F.col("product_key")], [F.col("_pkey")])
    delay = F.when(F.col("_days") >= 0, F.col("_days"))
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(delay).cast("long").alias("total_days_to_ship"),
        F.max(delay).alias("max_days_to_ship"),
        F.count_if(F.col("_days") > late_after_days).alias("late_lines"),
        F.count_if(F.col("_days") < 0).alias("early_lines"),
    )


def sales_cost_at_order_date(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each sales line costed at the product version valid on its order date.

    A version of a product number is valid from its start date through its
    rebuilt end date; a missing date leaves that side open.  Each line is costed
    once, by the valid version that starts last (then the highest version id);
    case and trailing spaces of the number are ignored.  A line with no valid
    version, or no order date, has NULL version columns.  ``line_cost`` is
    quantity x cost and ``margin`` the repaired amount minus that cost.
    """
    # One row per product number with its few versions, so that no line repeats.
    versions = products.groupBy(fold_key("prd_key").alias("_v_number")).agg(
        F.collect_list(F.struct("prd_start_date", "prd_id", "prd_end_date", "prd_cost")).alias("_versions")
    )
    day = F.col("sls_order_date")
    valid = F.filter(
        "_versions",
        lambda v: (v["prd_start_date"].isNull() | (v["prd_start_date"] <= day))
        & (v["prd_end_date"].isNull() | (day <= v["prd_end_date"])) & day.isNotNull(),
    )
    costed = (
        lookup_join(sales, versions, [fold_key("sls_prd_key")], [F.col("_v_number")])
        .withColumn("_version", F.array_max(valid))
        .withColumns({"version_id": F.col("_version.prd_id"), "version_cost": F.col("_version.prd_cost")})
    )
    line_cost = F.col("sls_quantity").cast("long") * F.col("version_cost")
    return costed.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_number"),
        F.col("sls_order_date").alias("order_date"),
        "version_id",
        "version_cost",
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_sales").alias("sales_amount"),
        line_cost.alias("line_cost"),
        (F.col("sls_sales").cast("long") - line_cost).alias("margin"),
    )


def customer_cohorts(sales: DataFrame) -> DataFrame:
    """Customers grouped by the year of their first order, followed across order years.

    Over cleaned sales lines with a customer id and an order date: a customer's
    cohort is the year of its first order.  One row per (cohort_year,
    order_year): customers ordering that year, lines, and repaired amount.
    Sales are first aggregated per (customer, year) map-side, so the window
    that finds each customer's first year sees one row per year, however many
    lines a customer has.
    """
    per_year = (
        sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_date").isNotNull())
        .groupBy("sls_cust_id", F.year("sls_order_date").alias("order_year"))
        .agg(F.count(F.lit(1)).alias("_lines"), F.sum("sls_sales").alias("_amount"))
    )
    first = F.min("order_year").over(Window.partitionBy("sls_cust_id"))
    with_cohort = per_year.withColumn("cohort_year", first)
    return with_cohort.groupBy("cohort_year", "order_year").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("_lines").cast("long").alias("lines"),
        F.sum("_amount").cast("long").alias("sales_amount"),
    )


def late_deliveries_by_year(sales: DataFrame) -> DataFrame:
    """Sales lines shipped after their due date, per order year.

    Over cleaned sales lines: lines per order year (NULL year kept), lines whose
    ship date is after the due date, and the total and longest days late among
    those.  A line missing either date is not late.  One aggregate, combined
    map-side.
    """
    days_late = F.datediff("sls_ship_date", "sls_due_date")
    late = F.col("sls_ship_date") > F.col("sls_due_date")
    return sales.groupBy(F.year("sls_order_date").alias("order_year")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(late).alias("late_lines"),
        F.sum(F.when(late, days_late)).cast("long").alias("total_days_late"),
        F.max(F.when(late, days_late)).alias("max_days_late"),
    )
