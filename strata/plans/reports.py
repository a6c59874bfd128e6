"""Named reports and jobs over a folder of raw tables.

Each function takes a ``SparkSession`` and the folder that holds the raw tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Reports that clean data
build silver on the fly from the raw (bronze) tables with the silver models;
jobs that write tables (``load_bronze``, ``load_silver``, ``publish_gold``,
``refresh_warehouse``, ``load_run_log``, ``incremental_sales_ingest``) write a
fresh warehouse under the shared checkpoint folder unless one is given.

Reports use the fixed check time ``REPORT_AS_OF`` unless ``as_of`` is passed, so
that their results are reproducible; load jobs default to the wall clock.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import REPORT_AS_OF, AsOf, as_of_literal, checkpointed, scratch_path, stored
from strata.functions.cleanse import (
    CRM_GENDER,
    ERP_GENDER,
    MARITAL_STATUS,
    PRODUCT_LINE,
    category_id,
    decode_codes,
    fill_default,
    fold_key,
    null_after,
    parse_int_date,
    product_number,
    repair_amount,
    repair_price,
    standardize_country as standardize_country_rule,
    strip_prefix,
    strip_separators,
    trim_spaces,
)
from strata.operators import quality as Q
from strata.operators.dedup import latest_per_key
from strata.operators.history import previous_version_values, version_end_dates
from strata.operators.intervals import overlapping_pairs
from strata.operators.joins import lookup_join, not_in, unmatched_rows
from strata.operators.keys import with_surrogate_key
from strata.operators.nearest import nearest_vectors as most_similar
from strata.operators.profile import approx_key_cardinality as approx_cardinality
from strata.plans import deliveries as D
from strata.plans import erasure
from strata.plans import event_reports as E
from strata.plans import forecast
from strata.plans import gold as G
from strata.plans import pipeline as P
from strata.plans import sales_reports as B
from strata.plans import silver as S
from strata.schemas import BRONZE, EVENTS, SOURCE_FILES, TABLE_ORDER
from strata.sources.delivery import (
    LINES_SCHEMA,
    accepted_rows,
    rejected_lines,
    typed_file,
)
from strata.sources.tables import BRONZE_LAYER, SILVER_LAYER, Warehouse, read_table
from strata.streaming import event_stream as V
from strata.streaming.sales_ingest import SalesIngest


# ---------------------------------------------------------------------------
# inputs


def bronze(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A raw table, read with its declared schema."""
    return read_table(spark, folder, table, BRONZE[table])


def delivery_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered source files as text lines (``extract_lines``)."""
    return read_table(spark, folder, "extract_lines", LINES_SCHEMA)


def silver(spark: SparkSession, folder: str, table: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """A silver table computed from its raw table (not written anywhere)."""
    return S.SILVER_MODELS[table](bronze(spark, folder, table), as_of)


def _new_warehouse(spark: SparkSession, warehouse: str | None) -> Warehouse:
    return Warehouse(spark, warehouse or scratch_path(spark, "strata-warehouse"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _value_counts(df: DataFrame, col: str) -> DataFrame:
    """One row per distinct raw value (NULL included): raw_value, row_count."""
    return df.groupBy(F.col(col).alias("raw_value")).agg(F.count(F.lit(1)).alias("row_count"))


# ---------------------------------------------------------------------------
# column rules, shown per distinct raw value or per row


def trim_customer_names(spark: SparkSession, folder: str) -> DataFrame:
    """Customer names with spaces removed at both ends; keys untouched."""
    return bronze(spark, folder, "crm_cust_info").select(
        "cst_id",
        "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
    )


def _decode_profile(df: DataFrame, col: str, label: Column) -> DataFrame:
    counts = _value_counts(df, col)
    return counts.select("raw_value", label.alias("label"), "row_count")


def decode_marital_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw marital status code with its label and row count."""
    df = bronze(spark, folder, "crm_cust_info")
    return _decode_profile(df, "cst_marital_status", decode_codes("raw_value", MARITAL_STATUS))


def decode_crm_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw CRM gender code with its label (one-letter codes only) and row count."""
    df = bronze(spark, folder, "crm_cust_info")
    return _decode_profile(df, "cst_gender", decode_codes("raw_value", CRM_GENDER))


def decode_product_line(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw product line code with its line name and row count."""
    df = bronze(spark, folder, "crm_prd_info")
    return _decode_profile(df, "prd_line", decode_codes("raw_value", PRODUCT_LINE))


def decode_erp_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw ERP gender value (letter or word) with its label and row count."""
    df = bronze(spark, folder, "erp_cust_az12")
    return _decode_profile(df, "gen", decode_codes("raw_value", ERP_GENDER))


def standardize_country(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw country value with its standardized name and row count."""
    counts = _value_counts(bronze(spark, folder, "erp_loc_a101"), "cntry")
    return counts.select("raw_value", standardize_country_rule("raw_value").alias("country"), "row_count")


def strip_erp_id_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw ERP demographics id with the NAS prefix removed, and its row count."""
    counts = _value_counts(bronze(spark, folder, "erp_cust_az12"), "cid")
    return counts.select("raw_value", strip_prefix("raw_value").alias("cid"), "row_count")


def strip_location_id_hyphens(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw ERP location id with every hyphen removed, and its row count."""
    counts = _value_counts(bronze(spark, folder, "erp_loc_a101"), "cid")
    return counts.select("raw_value", strip_separators("raw_value").alias("cid"), "row_count")


def split_product_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each product version's raw key split into category id and product number."""
    return bronze(spark, folder, "crm_prd_info").select(
        "prd_id",
        category_id("prd_key").alias("cat_id"),
        product_number("prd_key").alias("product_number"),
    )


def default_product_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Product costs with NULL replaced by 0; negative costs kept."""
    return bronze(spark, folder, "crm_prd_info").select(
        "prd_id", fill_default("prd_cost", 0).alias("prd_cost")
    )


def parse_order_date(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Each raw integer order date with the date it spells and its row count.

    Zero and values not eight characters long give NULL.  An eight-character
    value that is no real date fails the job when ``strict`` and gives NULL
    otherwise; the raw tables hold such values, so the default is lenient.
    """
    counts = _value_counts(bronze(spark, folder, "crm_sales_details"), "sls_order_date")
    return counts.select(
        "raw_value", parse_int_date("raw_value", strict).alias("order_date"), "row_count"
    )


def null_future_birth_dates(spark: SparkSession, folder: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """ERP birth dates with those after ``as_of`` cleared."""
    return bronze(spark, folder, "erp_cust_az12").select(
        "cid", null_after("bdate", as_of_literal(as_of)).alias("bdate")
    )


def repair_sales_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sales lines with the repaired line amount beside the raw one."""
    return bronze(spark, folder, "crm_sales_details").select(
        "sls_ord_num", "sls_prd_key", "sls_sales", "sls_quantity", "sls_price",
        repair_amount("sls_sales", "sls_quantity", "sls_price").alias("new_sales"),
    )


def repair_unit_price(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sales lines with the repaired unit price beside the raw one."""
    return bronze(spark, folder, "crm_sales_details").select(
        "sls_ord_num", "sls_prd_key", "sls_sales", "sls_quantity", "sls_price",
        repair_price("sls_sales", "sls_quantity", "sls_price").alias("new_price"),
    )


# ---------------------------------------------------------------------------
# silver models


def silver_customers(spark: SparkSession, folder: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Cleaned CRM customers: newest version per id, trimmed names, decoded codes."""
    return silver(spark, folder, "crm_cust_info", as_of)


def silver_products(spark: SparkSession, folder: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Cleaned CRM product versions with split key and rebuilt end dates."""
    return silver(spark, folder, "crm_prd_info", as_of)


def silver_sales(spark: SparkSession, folder: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Cleaned CRM sales lines: parsed order date, repaired amount and price."""
    return silver(spark, folder, "crm_sales_details", as_of)


def silver_demographics(spark: SparkSession, folder: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Cleaned ERP demographics: ids without prefix, no future birth dates, gender labels."""
    return silver(spark, folder, "erp_cust_az12", as_of)


def silver_locations(spark: SparkSession, folder: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Cleaned ERP locations: ids without hyphens, standardized countries."""
    return silver(spark, folder, "erp_loc_a101", as_of)


def silver_categories(spark: SparkSession, folder: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """The category lookup as silver holds it."""
    return silver(spark, folder, "erp_px_cat_g1v2", as_of)


def latest_customer_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The newest raw row of each customer id, unchanged; rows without an id dropped."""
    return latest_per_key(bronze(spark, folder, "crm_cust_info"), ["cst_id"], "cst_create_date")


def product_version_end_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each product version with the end date rebuilt from the next version's start."""
    raw = bronze(spark, folder, "crm_prd_info").select("prd_id", "prd_key", "prd_start_date")
    return version_end_dates(raw, ["prd_key"], "prd_start_date", "valid_to", ["prd_id"])


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each product version's cost over its validity interval, beside the previous version's.

    Versions of a raw product key are ordered by start date (NULL first), then
    version id; ``valid_to`` is the rebuilt end date, costs follow the silver rule
    (NULL is 0), and ``cost_change`` is the cost minus the previous version's.
    """
    raw = bronze(spark, folder, "crm_prd_info").select(
        "prd_key", "prd_id", "prd_start_date", fill_default("prd_cost", 0).alias("cost")
    )
    with_end = version_end_dates(raw, ["prd_key"], "prd_start_date", "valid_to", ["prd_id"])
    with_prev = previous_version_values(
        with_end, ["prd_key"], "prd_start_date", "cost", "previous_cost", ["prd_id"]
    )
    return with_prev.select(
        "prd_key",
        product_number("prd_key").alias("product_number"),
        "prd_id",
        F.col("prd_start_date").alias("valid_from"),
        "valid_to",
        "cost",
        "previous_cost",
        (F.col("cost") - F.col("previous_cost")).alias("cost_change"),
    )


def current_product_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The current (latest-starting) version of every raw product key."""
    raw = bronze(spark, folder, "crm_prd_info").select("prd_key", "prd_start_date", "prd_id")
    newest = latest_per_key(raw, ["prd_key"], "prd_start_date")
    return newest.select(
        "prd_key", product_number("prd_key").alias("product_number"), "prd_id", "prd_start_date"
    )


def products_with_category(spark: SparkSession, folder: str) -> DataFrame:
    """Every product version with the attributes of its category (NULL when none)."""
    products = bronze(spark, folder, "crm_prd_info").select(
        "prd_id", category_id("prd_key").alias("cat_id")
    )
    joined = G.products_with_category(products, bronze(spark, folder, "erp_px_cat_g1v2"))
    return joined.select("prd_id", "cat_id", "cat", "subcat", "maintenance")


def resolve_customer_gender(spark: SparkSession, folder: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Each customer's CRM and ERP gender and the resolved gender."""
    customers = silver(spark, folder, "crm_cust_info", as_of)
    demo = silver(spark, folder, "erp_cust_az12", as_of).select(
        F.col("cid").alias("_demo_cid"), F.col("gen").alias("erp_gender")
    )
    joined = lookup_join(customers, demo, [fold_key("cst_key")], [fold_key("_demo_cid")])
    return joined.select(
        "cst_id",
        F.col("cst_gender").alias("crm_gender"),
        "erp_gender",
        G.resolved_gender().alias("gender"),
    )


# ---------------------------------------------------------------------------
# gold star


def _silver_set(spark: SparkSession, folder: str, as_of: AsOf,
                tables: list[str] | None = None) -> dict[str, DataFrame]:
    return {t: silver(spark, folder, t, as_of) for t in (tables or TABLE_ORDER)}


def dim_customers(spark: SparkSession, folder: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Customer dimension with ERP birth date, country, resolved gender and a surrogate key."""
    s = _silver_set(spark, folder, as_of, ["crm_cust_info", "erp_cust_az12", "erp_loc_a101"])
    return G.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def dim_products(spark: SparkSession, folder: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Product dimension: current versions with category attributes and a surrogate key."""
    s = _silver_set(spark, folder, as_of, ["crm_prd_info", "erp_px_cat_g1v2"])
    return G.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])


def _star(spark: SparkSession, folder: str, as_of: AsOf) -> tuple[DataFrame, DataFrame, DataFrame]:
    s = _silver_set(spark, folder, as_of)
    customers = G.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])
    products = G.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])
    fact = G.fact_sales(s["crm_sales_details"], products, customers)
    return fact, products, customers


def fact_sales(spark: SparkSession, folder: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Sales fact with product and customer surrogate keys, three dates and three measures."""
    return _star(spark, folder, as_of)[0]


def customer_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive 64-bit keys 1..n for the distinct customer ids, in id order."""
    ids = bronze(spark, folder, "crm_cust_info").where(F.col("cst_id").isNotNull()).select("cst_id").distinct()
    keyed = with_surrogate_key(ids, [F.col("cst_id").asc()], "customer_key")
    return keyed.select("cst_id", "customer_key")


def star_integrity_orphans(spark: SparkSession, folder: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Fact rows whose product or customer key is NULL or finds no dimension row."""
    fact, products, customers = _star(spark, folder, as_of)
    return unmatched_rows(
        stored(fact),  # so that its joins run once
        [(products, F.col("product_key"), "product_key"),
         (customers, F.col("customer_key"), "customer_key")],
    )


def sales_by_category_year(spark: SparkSession, folder: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Sales lines, quantity and amount per product category and order year."""
    s = _silver_set(spark, folder, as_of)
    joined = G.customers_with_erp(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])
    return G.sales_by_category_year(
        s["crm_sales_details"], s["crm_prd_info"], s["erp_px_cat_g1v2"], joined
    )


def sales_by_country_year(spark: SparkSession, folder: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Sales lines, quantity and amount per customer country and order year."""
    s = _silver_set(spark, folder, as_of)
    joined = G.customers_with_erp(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])
    return G.sales_by_country_year(
        s["crm_sales_details"], s["crm_prd_info"], s["erp_px_cat_g1v2"], joined
    )


def shipping_delay_by_category(spark: SparkSession, folder: str, as_of: AsOf = REPORT_AS_OF,
                               late_after_days: int = 7) -> DataFrame:
    """Order-to-shipment delay per product category: lines, total and longest days, late lines."""
    fact, products, _ = _star(spark, folder, as_of)
    return G.shipping_delay_by_category(fact, products, late_after_days)


def overlapping_product_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of versions of one product that the source declares valid on the same day.

    Takes the delivered dates, not the rebuilt ones, and joins versions under all category prefixes.
    """
    products = bronze(spark, folder, "crm_prd_info")
    number = F.nullif(fold_key(product_number("prd_key")), F.lit(""))
    pairs = overlapping_pairs(
        products.withColumn("product_number", number), "product_number", "prd_id", "prd_start_date", "prd_end_date"
    )
    return pairs.withColumnsRenamed({"id_a": "prd_id_a", "id_b": "prd_id_b"})


def sales_cost_at_order_date(spark: SparkSession, folder: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Each cleaned sales line costed at the product version valid on its order date."""
    return G.sales_cost_at_order_date(
        silver(spark, folder, "crm_sales_details", as_of), silver(spark, folder, "crm_prd_info", as_of)
    )


def customer_cohorts(spark: SparkSession, folder: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Customers by first-order year, with customers, lines and amount per later order year."""
    return G.customer_cohorts(silver(spark, folder, "crm_sales_details", as_of))


def late_deliveries_by_year(spark: SparkSession, folder: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Lines shipped after their due date per order year, with days late."""
    return G.late_deliveries_by_year(silver(spark, folder, "crm_sales_details", as_of))


def customer_order_counts(spark: SparkSession, folder: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Orders, lines, repaired amount and first and last order date per customer id."""
    sales = silver(spark, folder, "crm_sales_details", as_of)
    return sales.groupBy("sls_cust_id").agg(
        F.count_distinct("sls_ord_num").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("sls_sales").cast("long").alias("sales_amount"),
        F.min("sls_order_date").alias("first_order_date"),
        F.max("sls_order_date").alias("last_order_date"),
    )


# ---------------------------------------------------------------------------
# quality checks


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated or NULL primary keys of the five keyed raw tables."""
    keys = [
        ("crm_cust_info", "cst_id"),
        ("crm_prd_info", "prd_id"),
        ("erp_cust_az12", "cid"),
        ("erp_loc_a101", "cid"),
        ("erp_px_cat_g1v2", "id"),
    ]
    return _union([
        Q.check_primary_key(bronze(spark, folder, t), k).select(
            F.lit(t).alias("table_name"), "key_value", "row_count"
        )
        for t, k in keys
    ])


UNTRIMMED_COLUMNS = [
    ("crm_cust_info", ["cst_firstname", "cst_lastname", "cst_marital_status", "cst_gender"]),
    ("crm_prd_info", ["prd_nm"]),
    ("crm_sales_details", ["sls_ord_num", "sls_prd_key"]),
    ("erp_px_cat_g1v2", ["cat", "subcat", "maintenance"]),
]


def untrimmed_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct text values with a leading space, per table and column, with counts."""
    return _union([
        Q.check_whitespace(bronze(spark, folder, t), cols).select(
            F.lit(t).alias("table_name"), "column_name", "value", "row_count"
        )
        for t, cols in UNTRIMMED_COLUMNS
    ])


DOMAIN_COLUMNS = [
    ("crm_cust_info", ["cst_marital_status", "cst_gender"]),
    ("crm_prd_info", ["prd_line"]),
    ("erp_cust_az12", ["gen"]),
    ("erp_loc_a101", ["cntry"]),
    ("erp_px_cat_g1v2", ["cat", "subcat", "maintenance"]),
]


def domain_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw values (NULL included) of the code columns, with counts."""
    return _union([
        Q.profile_domain(bronze(spark, folder, t), cols).select(
            F.lit(t).alias("table_name"), "column_name", "value", "row_count"
        )
        for t, cols in DOMAIN_COLUMNS
    ])


def negative_or_missing_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Product versions whose cost is NULL or negative."""
    return Q.check_non_negative(bronze(spark, folder, "crm_prd_info"), "prd_cost")


def orphan_references(spark: SparkSession, folder: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """References that will not join: ERP ids unknown to the CRM, sales with unknown keys."""
    s = _silver_set(spark, folder, as_of)
    # Three checks read the customers' keys.
    s["crm_cust_info"] = checkpointed(s["crm_cust_info"].select("cst_id", "cst_key"))
    checks = [
        ("demographics_customer", s["erp_cust_az12"], "cid", s["crm_cust_info"], "cst_key"),
        ("location_customer", s["erp_loc_a101"], "cid", s["crm_cust_info"], "cst_key"),
        ("sales_customer", s["crm_sales_details"], "sls_cust_id", s["crm_cust_info"], "cst_id"),
        ("sales_product", s["crm_sales_details"], "sls_prd_key", s["crm_prd_info"], "prd_key"),
    ]
    return _union([
        Q.check_references(child, ck, parent, pk).select(
            F.lit(name).alias("check"), "ref_value", "row_count"
        )
        for name, child, ck, parent, pk in checks
    ])


def invalid_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order dates that are no plausible yyyyMMdd date in 2000-2030 (0 shown as NULL)."""
    sales = bronze(spark, folder, "crm_sales_details").select("sls_ord_num", "sls_order_date")
    return Q.check_int_date(sales, "sls_order_date")


def date_order_violations(spark: SparkSession, folder: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Cleaned sales lines ordered after they shipped or fell due."""
    sales = S.without_audit(silver(spark, folder, "crm_sales_details", as_of))
    return Q.check_date_order(sales, "sls_order_date", ["sls_ship_date", "sls_due_date"])


def amount_violations(spark: SparkSession, folder: str, layer: str = "silver",
                      as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Distinct amount, quantity and price triples that break the amount rule."""
    if layer == "bronze":
        sales = bronze(spark, folder, "crm_sales_details")
    elif layer == "silver":
        sales = silver(spark, folder, "crm_sales_details", as_of)
    else:
        raise ValueError("layer must be 'silver' or 'bronze'")
    return Q.check_amounts(sales, "sls_sales", "sls_quantity", "sls_price")


def amount_repair_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and repaired amount and price side by side for raw lines failing the amount rule."""
    return Q.preview_repairs(
        bronze(spark, folder, "crm_sales_details"), "sls_sales", "sls_quantity", "sls_price"
    )


def future_birth_dates(spark: SparkSession, folder: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Raw ERP birth dates later than the check time."""
    demo = bronze(spark, folder, "erp_cust_az12").select("cid", "bdate")
    return Q.check_future_dates(demo, "bdate", as_of_literal(as_of))


def erp_ids_not_in_crm(spark: SparkSession, folder: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Cleaned ERP demographics rows whose id is NOT IN the CRM customer numbers."""
    demo = S.without_audit(silver(spark, folder, "erp_cust_az12", as_of))
    customers = silver(spark, folder, "crm_cust_info", as_of)
    return not_in(demo, fold_key("cid"), customers, fold_key("cst_key"))


def unmatched_product_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Category ids derived from product keys that the category lookup lacks."""
    per_key = bronze(spark, folder, "crm_prd_info").groupBy(
        category_id("prd_key").alias("cat_id"), "prd_key"
    ).agg(F.count(F.lit(1)).alias("_rows"))
    ids = bronze(spark, folder, "erp_px_cat_g1v2").select(fold_key("id").alias("_id")).distinct()
    missing = lookup_join(per_key, ids, [fold_key("cat_id")], [F.col("_id")], "left_anti")
    return missing.groupBy("cat_id").agg(
        F.sum("_rows").cast("long").alias("product_rows"),
        F.count("prd_key").alias("product_keys"),
    )


def dimension_key_fanout(spark: SparkSession, folder: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Natural keys that repeat after the dimension joins, with their row counts."""
    s = _silver_set(spark, folder, as_of)
    return _key_fanout(
        G.customers_with_erp(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]),
        G.current_products(s["crm_prd_info"], s["erp_px_cat_g1v2"]),
    )


def _key_fanout(customers: DataFrame, products: DataFrame) -> DataFrame:
    return _union([
        Q.check_join_fanout(customers, F.col("cst_id").cast("string")).select(
            F.lit("dim_customers").alias("dimension"), "key_value", "row_count"
        ),
        Q.check_join_fanout(products, fold_key("product_number")).select(
            F.lit("dim_products").alias("dimension"), "key_value", "row_count"
        ),
    ])


def gender_conflict_profile(spark: SparkSession, folder: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """The CRM and ERP gender combinations that occur and what each resolves to."""
    s = _silver_set(spark, folder, as_of, ["crm_cust_info", "erp_cust_az12", "erp_loc_a101"])
    joined = G.customers_with_erp(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])
    pairs = joined.select(F.col("cst_gender").alias("crm_gender"), "erp_gender")
    resolved = F.coalesce(
        F.nullif(F.col("crm_gender"), F.lit("Unknown")), F.col("erp_gender"), F.lit("Unknown")
    )
    out = Q.profile_conflicts(pairs, "crm_gender", "erp_gender", resolved)
    return out.withColumnRenamed("resolved", "resolved_gender")


def approx_key_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts and estimated distinct key values of the raw tables, in one pass each."""
    keys = [
        ("crm_cust_info", ["cst_id", "cst_key"]),
        ("crm_prd_info", ["prd_key"]),
        ("crm_sales_details", ["sls_ord_num", "sls_prd_key", "sls_cust_id"]),
        ("erp_cust_az12", ["cid"]),
        ("erp_loc_a101", ["cid"]),
    ]
    return _union([approx_cardinality(bronze(spark, folder, t), t, cols) for t, cols in keys])


def _check_count(stage: str, table: str, check: str, violations: DataFrame, gate: bool = True) -> DataFrame:
    """One summary row: how many rows a check returned and whether it passed."""
    return violations.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(stage).alias("stage"),
        F.lit(table).alias("table_name"),
        F.lit(check).alias("check"),
        F.col("violations").cast("long").alias("violations"),
        (F.col("violations") == 0).alias("passed") if gate else F.lit(None).cast("boolean").alias("passed"),
    )


def _table_checks(stage: str, table: str, as_of: AsOf) -> list:
    """The single-table checks of one table at one stage (bronze or silver)."""
    untrimmed = {
        "crm_cust_info": ["cst_firstname", "cst_lastname", "cst_marital_status", "cst_gender"],
        "crm_prd_info": ["prd_nm"],
        "crm_sales_details": ["sls_ord_num", "sls_prd_key"],
        "erp_px_cat_g1v2": ["cat", "subcat", "maintenance"],
    }.get(table, [])
    domains = dict(DOMAIN_COLUMNS).get(table, [])
    keys = {"crm_cust_info": "cst_id", "crm_prd_info": "prd_id", "erp_px_cat_g1v2": "id"}
    if stage == "bronze":
        keys.update({"erp_cust_az12": "cid", "erp_loc_a101": "cid"})
    checks = []
    if table in keys:
        key = F.col(keys[table])
        value = fold_key(key) if table in ("erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2") else key
        checks.append(Q.ValueCheck("primary_key", value, repeated_or_null=True))
    checks += [Q.ValueCheck(f"untrimmed_{c}", F.col(c), where=Q.has_leading_space(c)) for c in untrimmed]
    checks += [Q.ValueCheck(f"domain_{c}", F.col(c)) for c in domains]
    if table == "crm_prd_info":
        cost = F.col("prd_cost")
        checks.append(Q.RowCheck("negative_or_missing_cost", cost.isNull() | (cost < 0)))
    if table == "crm_sales_details":
        order = F.col("sls_order_date")
        if stage == "bronze":
            checks.append(Q.RowCheck("invalid_order_dates", Q.int_date_out_of_range("sls_order_date")))
            order = parse_int_date("sls_order_date", strict=False)
        late = (order > F.col("sls_ship_date")) | (order > F.col("sls_due_date"))
        checks.append(Q.RowCheck("date_order", late))
        triple = F.to_json(F.struct("sls_sales", "sls_quantity", "sls_price"))
        checks.append(Q.ValueCheck("amounts", triple,
                                   where=Q.amount_is_bad("sls_sales", "sls_quantity", "sls_price")))
    if table == "erp_cust_az12":
        bdate = F.col("bdate").cast("timestamp_ntz")
        checks.append(Q.RowCheck("future_birth_dates", bdate > as_of_literal(as_of)))
    return checks


def silver_quality_checks(spark: SparkSession, folder: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Quality checks on every raw table before the silver load and on silver after it.

    One row per stage, table and check: the number of offending rows (or
    distinct offending values) and whether the check passed.  All single-table
    checks of a table run in one pass over it (``check_summary``).  Profiles of
    code columns (``domain_*``) count distinct values and have ``passed`` NULL,
    since they are read, not gated.  ERP ids unknown to the CRM are checked with
    an anti join against the cleaned customers.
    """
    layers = {
        "bronze": {t: bronze(spark, folder, t) for t in TABLE_ORDER},
        "silver": _silver_set(spark, folder, as_of),
    }
    # Four checks look customers up, so they are cleaned once.
    customers = layers["silver"]["crm_cust_info"] = checkpointed(layers["silver"]["crm_cust_info"])
    rows = []
    for stage in ("bronze", "silver"):
        for table in TABLE_ORDER:
            df = layers[stage][table]
            summary = Q.check_summary(df, _table_checks(stage, table, as_of))
            rows.append(summary.select(
                F.lit(stage).alias("stage"),
                F.lit(table).alias("table_name"),
                "check",
                "violations",
                F.when(F.col("check").startswith("domain_"), F.lit(None).cast("boolean"))
                .otherwise(F.col("violations") == 0).alias("passed"),
            ))
        demo, loc = layers[stage]["erp_cust_az12"], layers[stage]["erp_loc_a101"]
        demo_ids = demo.select(strip_prefix("cid").alias("cid")) if stage == "bronze" else demo
        loc_ids = loc.select(strip_separators("cid").alias("cid")) if stage == "bronze" else loc
        rows += [
            _check_count(stage, "erp_cust_az12", "unknown_customer",
                         Q.check_references(demo_ids, "cid", customers, "cst_key")),
            _check_count(stage, "erp_loc_a101", "unknown_customer",
                         Q.check_references(loc_ids, "cid", customers, "cst_key")),
        ]
    return _union(rows)


def gold_quality_checks(spark: SparkSession, folder: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Checks of the gold star: keys repeated by the dimension joins, customers whose
    CRM and ERP genders disagree, and fact rows missing a dimension.

    One row per check: the number of offending rows and whether the check passed.
    The gender conflict count is a profile (``passed`` NULL).
    """
    s = _silver_set(spark, folder, as_of)
    # Two checks read the joined customers, so they are joined once.
    joined = stored(G.customers_with_erp(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]).select("cst_id", "cst_gender", "erp_gender"))
    fanout = _key_fanout(joined, G.current_products(s["crm_prd_info"], s["erp_px_cat_g1v2"]))
    conflicts = joined.where(
        (F.col("cst_gender") != "Unknown")
        & F.col("erp_gender").isNotNull()
        & (F.col("erp_gender") != "Unknown")
        & (F.col("cst_gender") != F.col("erp_gender"))
    )
    orphans = star_integrity_orphans(spark, folder, as_of)
    return _union([
        _check_count("gold", "dim_customers", "key_fanout", fanout.where(F.col("dimension") == "dim_customers")),
        _check_count("gold", "dim_products", "key_fanout", fanout.where(F.col("dimension") == "dim_products")),
        _check_count("gold", "dim_customers", "gender_conflicts", conflicts, gate=False),
        _check_count("gold", "fact_sales", "missing_dimension", orphans),
    ])


# ---------------------------------------------------------------------------
# sales reports


def report_sales_monthly(spark: SparkSession, folder: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Monthly orders, customers, quantity and amount, with running and year-before amounts."""
    return B.monthly_sales(silver(spark, folder, "crm_sales_details", as_of))


def report_customers(spark: SparkSession, folder: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Every customer scored by how recently, how often and for how much it bought."""
    return B.customer_scores(
        silver(spark, folder, "crm_cust_info", as_of), silver(spark, folder, "crm_sales_details", as_of)
    )


def report_products(spark: SparkSession, folder: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Every product with its sales, buyers, sales rank and cumulative revenue share."""
    return B.product_ranking(
        silver(spark, folder, "crm_prd_info", as_of), silver(spark, folder, "crm_sales_details", as_of)
    )


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products bought in the same order, with their lift."""
    return B.products_bought_together(bronze(spark, folder, "crm_sales_details"))


def repeat_purchase_intervals(spark: SparkSession, folder: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Days between consecutive orders of a customer, per order year."""
    return B.reorder_intervals(silver(spark, folder, "crm_sales_details", as_of))


def reconcile_sales_layers(spark: SparkSession, folder: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Sales lines and amounts per year in the raw table, in silver and in the gold fact."""
    return B.sales_reconciliation(bronze(spark, folder, "crm_sales_details"), fact_sales(spark, folder, as_of))


def customers_by_level(spark: SparkSession, folder: str, as_of: AsOf = REPORT_AS_OF, output: str | None = None) -> DataFrame:
    """Distinct customers per category, country and year and for all totals above.

    The sketches of the finest level stay at ``output``, from which
    ``sales_reports.customers_by_level`` gives further totals without reading sales again.
    """
    path = output or scratch_path(spark, "customer-sketches")
    B.customer_sketches(*_star(spark, folder, as_of)).write.mode("overwrite").parquet(path)
    return B.customers_by_level(spark.read.parquet(path))


def order_values_by_country(spark: SparkSession, folder: str, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """Orders per customer country with their median, 90th and 99th percentile of value."""
    s = _silver_set(spark, folder, as_of, ["crm_sales_details", "crm_cust_info", "erp_loc_a101"])
    return B.order_values_by_country(s["crm_sales_details"], s["crm_cust_info"], s["erp_loc_a101"])


def forecast_category_sales(spark: SparkSession, folder: str, year: int = 2025, as_of: AsOf = REPORT_AS_OF) -> DataFrame:
    """A year's monthly sales per product category, forecast from the six years before it, beside the true ones."""
    s = _silver_set(spark, folder, as_of)
    joined = G.customers_with_erp(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])
    monthly = G.sales_by_category(
        s["crm_sales_details"], s["crm_prd_info"], s["erp_px_cat_g1v2"], joined, F.trunc("sls_order_date", "month"), "month"
    )
    return forecast.forecast_sales(checkpointed(monthly), year)


# ---------------------------------------------------------------------------
# user events


def events(spark: SparkSession, folder: str) -> DataFrame:
    """The table of user events."""
    return read_table(spark, folder, "events", EVENTS)


def purchases_with_last_view(spark: SparkSession, folder: str) -> DataFrame:
    """Each purchase with the same user's latest view before it, to credit what led to the sale."""
    return E.purchases_with_last_view(events(spark, folder))


def signup_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """How far each user got from signup over view and click to purchase within a day."""
    return E.funnel_steps(events(spark, folder))


def _event_stream(spark: SparkSession, folder: str, name: str, summarize, merge, output: str | None) -> DataFrame:
    out = output or scratch_path(spark, f"strata-{name}")
    # A pattern finds a single file and a folder of part files.
    stream = V.EventSummary(spark, f"{folder}/events.parque[t]", f"{out}/data", f"{out}/checkpoint", summarize, merge)
    stream.run()
    return stream.result()


def hourly_event_counts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Stream the events into counts per type and hour; events without a time go to ``untimed``."""
    out = output or scratch_path(spark, "strata-hourly-events")
    _event_stream(spark, folder, "untimed-events", V.without_time, lambda rows: rows, f"{out}/untimed")
    return _event_stream(spark, folder, "hourly-events", V.count_by_hour, V.add_hours, f"{out}/hours")


def user_sessions(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Stream the events into sessions per user, which end after 30 minutes without an event."""
    return _event_stream(spark, folder, "user-sessions", V.sessions, V.join_sessions, output)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most similar vectors of every vector, for recommendations and search by similarity."""
    return most_similar(read_table(spark, folder, "embeddings"))


# ---------------------------------------------------------------------------
# delivery files


def typed_sales_from_file(spark: SparkSession, folder: str) -> DataFrame:
    """The sales file's good lines as typed bronze rows, with their line numbers."""
    typed = typed_file(delivery_lines(spark, folder), "sales_details.csv")
    return accepted_rows(typed, BRONZE["crm_sales_details"], keep=("line_no",))


def ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered line that cannot be typed into its bronze table, with the reason."""
    lines = delivery_lines(spark, folder)
    return _union([rejected_lines(typed_file(lines, f)) for f, _ in SOURCE_FILES])


# ---------------------------------------------------------------------------
# load jobs


def load_bronze(spark: SparkSession, folder: str, max_errors: int = 10,
                warehouse: str | None = None) -> DataFrame:
    """Load the delivered files into the six bronze tables; one summary row per file."""
    wh = _new_warehouse(spark, warehouse)
    loads = P.load_bronze(delivery_lines(spark, folder), wh, max_errors)
    return P.loads_frame(spark, loads)


def load_silver(spark: SparkSession, folder: str, as_of: AsOf = REPORT_AS_OF,
                warehouse: str | None = None) -> DataFrame:
    """Rebuild the six silver tables from the raw tables; rows read and written per table."""
    wh = _new_warehouse(spark, warehouse)
    raw = {t: bronze(spark, folder, t) for t in TABLE_ORDER}
    return P.table_loads_frame(spark, P.load_silver(raw, wh, as_of))


def publish_gold(spark: SparkSession, folder: str, as_of: AsOf = REPORT_AS_OF,
                 warehouse: str | None = None) -> DataFrame:
    """Take the raw tables through silver and publish the gold star; row count per object."""
    wh = _new_warehouse(spark, warehouse)
    raw = {t: bronze(spark, folder, t) for t in TABLE_ORDER}
    P.load_silver(raw, wh, as_of)
    return P.gold_counts_frame(spark, P.publish_gold(wh))


def refresh_warehouse(spark: SparkSession, folder: str, as_of: AsOf = REPORT_AS_OF,
                      max_errors: int = 10, warehouse: str | None = None) -> DataFrame:
    """Run delivery to bronze to silver to gold; row count per gold object."""
    wh = _new_warehouse(spark, warehouse)
    counts = P.refresh_warehouse(delivery_lines(spark, folder), wh, as_of, max_errors)
    return P.gold_counts_frame(spark, counts)


def load_run_log(spark: SparkSession, folder: str, as_of: AsOf = REPORT_AS_OF,
                 warehouse: str | None = None, max_errors: int = 10) -> DataFrame:
    """Load the delivery through bronze and silver once and return the run log rows.

    Silver is left out when a bronze file fails.  The log holds every failure, also of a silver step.
    """
    wh = _new_warehouse(spark, warehouse)
    log = P.RunLog(wh)
    try:
        files = P.load_bronze(delivery_lines(spark, folder), wh, max_errors, log=log)
        if all(f.status == "loaded" for f in files):
            raw = {t: wh.read(BRONZE_LAYER, t, BRONZE[t]) for t in TABLE_ORDER}
            P.load_silver(raw, wh, as_of, log=log)
    except P.LoadError:
        pass  # logged, which is what this job reports
    finally:
        log.flush()
    return P.read_run_log(wh).select(
        "run_id", "layer", "table_name", "rows_written", "seconds", "status", "error_message"
    )


def silver_load_errors(spark: SparkSession, folder: str, as_of: AsOf = REPORT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Load silver with strict order dates and return how each table's step ended.

    The load stops at the first failure; the tables after it are ``not_run`` and keep their contents.
    """
    wh = _new_warehouse(spark, warehouse)
    log = P.RunLog(wh)
    try:
        P.load_silver({t: bronze(spark, folder, t) for t in TABLE_ORDER}, wh, as_of, log=log, strict_dates=True)
    except P.LoadError:
        pass  # logged, which is what this job reports
    finally:
        log.flush()
    return P.read_silver_steps(wh).where(F.col("run_id") == log.run_id)


def load_error_log(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Load the delivery without tolerating rejected lines; the files that fail, with their errors."""
    wh = _new_warehouse(spark, warehouse)
    log = P.RunLog(wh)
    try:
        P.load_bronze(delivery_lines(spark, folder), wh, max_errors=0, log=log)
    finally:
        log.flush()
    return P.read_error_log(wh).where(F.col("run_id") == log.run_id)


def warehouse_catalog(spark: SparkSession, folder: str, as_of: AsOf = REPORT_AS_OF,
                      warehouse: str | None = None) -> DataFrame:
    """Publish bronze, silver and gold as named schemas; list their objects, columns and row counts."""
    wh = _new_warehouse(spark, warehouse)
    for table in TABLE_ORDER:
        wh.replace(BRONZE_LAYER, table, bronze(spark, folder, table))
    P.load_silver({t: wh.read(BRONZE_LAYER, t, BRONZE[t]) for t in TABLE_ORDER}, wh, as_of)
    P.publish_gold(wh)
    P.publish_schemas(wh)
    return P.describe_schemas(spark)


def append_sales_delivery(spark: SparkSession, folder: str, as_of: AsOf = REPORT_AS_OF,
                          warehouse: str | None = None) -> DataFrame:
    """Add the delivered sales lines to the silver sales of the raw table; all rows afterwards."""
    wh = _new_warehouse(spark, warehouse)
    if not wh.exists(SILVER_LAYER, "crm_sales_details"):
        wh.replace(SILVER_LAYER, "crm_sales_details", silver(spark, folder, "crm_sales_details", as_of))
    D.append_sales(delivery_lines(spark, folder), wh, as_of)
    return wh.read(SILVER_LAYER, "crm_sales_details")


def upsert_customers(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Customers of the delivery, stored with keys, then brought up to date from the customer table."""
    wh = _new_warehouse(spark, warehouse)
    if not wh.exists(SILVER_LAYER, D.CUSTOMERS):
        delivered = typed_file(delivery_lines(spark, folder), "cust_info.csv")
        D.update_customers(accepted_rows(delivered, BRONZE["crm_cust_info"]), wh)
    return D.update_customers(bronze(spark, folder, "crm_cust_info"), wh)


def erase_customers(spark: SparkSession, folder: str, ids: DataFrame | None = None, as_of: AsOf = REPORT_AS_OF,
                    warehouse: str | None = None) -> DataFrame:
    """Erase customers from a warehouse, by default every id divisible by 97; rows changed per bronze table.

    A warehouse without bronze tables first takes the raw ones.
    """
    wh = _new_warehouse(spark, warehouse)
    for table in TABLE_ORDER:
        if not wh.exists(BRONZE_LAYER, table):
            wh.replace(BRONZE_LAYER, table, bronze(spark, folder, table))
    if ids is None:
        known = wh.read(BRONZE_LAYER, "crm_cust_info").select("cst_id")
        ids = known.union(wh.read(BRONZE_LAYER, "crm_sales_details").select("sls_cust_id")).where("cst_id % 97 = 0")
    return erasure.erase_customers(wh, ids, as_of)


def preview_delivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored table, the rows that loading the delivery would keep, drop and add."""
    return D.preview_changes(delivery_lines(spark, folder), {t: bronze(spark, folder, t) for t in TABLE_ORDER})


def incremental_sales_ingest(spark: SparkSession, folder: str, as_of: AsOf = REPORT_AS_OF,
                             output: str | None = None) -> DataFrame:
    """Stream the delivered sales lines into silver sales rows; all rows once drained."""
    out = output or scratch_path(spark, "strata-sales-stream")
    ingest = SalesIngest(
        spark,
        source=f"{folder}/extract_lines.parque[t]",  # a pattern finds a single file and a folder of part files
        output=f"{out}/data",
        checkpoint=f"{out}/checkpoint",
        as_of=as_of,
    )
    ingest.run()
    return ingest.rows()

