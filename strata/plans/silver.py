"""Silver models: each cleans exactly one bronze table.

Every model is one ``select`` over its bronze table, so each rule reads raw
values only.  Customers shuffle once on ``cst_id`` (newest row per id, combined
map-side) and products on the raw product key (end dates, see
``version_end_dates`` for hot keys); the other four are map-only projections.  Every silver row carries the run's load time in
``dwh_create_date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.config import AsOf, as_of_literal
from strata.functions.cleanse import (
    CRM_GENDER,
    ERP_GENDER,
    MARITAL_STATUS,
    PRODUCT_LINE,
    category_id,
    decode_codes,
    fill_default,
    null_after,
    parse_int_date,
    product_number,
    repair_amount,
    repair_price,
    standardize_country,
    strip_prefix,
    strip_separators,
    trim_spaces,
)
from strata.operators.dedup import latest_per_key
from strata.operators.history import MAX_GROUP_ROWS, version_end_dates

AUDIT = "dwh_create_date"


def silver_customers(crm_cust_info: DataFrame, as_of: AsOf) -> DataFrame:
    """Newest version per customer id, names trimmed, marital status and gender decoded.

    Rows without an id are dropped; this is the only silver model that drops rows.
    """
    newest = latest_per_key(crm_cust_info, ["cst_id"], "cst_create_date")
    return newest.select(
        "cst_id",
        "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode_codes("cst_marital_status", MARITAL_STATUS).alias("cst_marital_status"),
        decode_codes("cst_gender", CRM_GENDER).alias("cst_gender"),
        "cst_create_date",
        as_of_literal(as_of).alias(AUDIT),
    )


def silver_products(
    crm_prd_info: DataFrame, as_of: AsOf, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Product versions with split key, default cost, decoded line and rebuilt end dates.

    End dates are computed over the raw key (category prefix included) before the
    key is replaced by its product number; the source end date is discarded.
    """
    with_end = version_end_dates(
        crm_prd_info, ["prd_key"], "prd_start_date", "_rebuilt_end", ["prd_id"], max_group_rows
    )
    return with_end.select(
        "prd_id",
        category_id("prd_key").alias("cat_id"),
        product_number("prd_key").alias("prd_key"),
        "prd_nm",
        fill_default("prd_cost", 0).alias("prd_cost"),
        decode_codes("prd_line", PRODUCT_LINE).alias("prd_line"),
        "prd_start_date",
        F.col("_rebuilt_end").alias("prd_end_date"),
        as_of_literal(as_of).alias(AUDIT),
    )


def silver_sales(
    crm_sales_details: DataFrame,
    as_of: AsOf,
    strict_dates: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Sales lines with a parsed order date and repaired amount and unit price.

    Both repairs read the raw values.  An eight-digit order date that is no real
    date fails the job when ``strict_dates`` and becomes NULL otherwise.
    ``keep`` names extra input columns carried through unchanged, first.
    """
    return crm_sales_details.select(
        *keep,
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        parse_int_date("sls_order_date", strict=strict_dates).alias("sls_order_date"),
        "sls_ship_date",
        "sls_due_date",
        repair_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        repair_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
        as_of_literal(as_of).alias(AUDIT),
    )


def silver_demographics(erp_cust_az12: DataFrame, as_of: AsOf) -> DataFrame:
    """ERP demographics: NAS prefix stripped, future birth dates cleared, gender decoded."""
    ts = as_of_literal(as_of)
    return erp_cust_az12.select(
        strip_prefix("cid").alias("cid"),
        null_after("bdate", ts).alias("bdate"),
        decode_codes("gen", ERP_GENDER).alias("gen"),
        ts.alias(AUDIT),
    )


def silver_locations(erp_loc_a101: DataFrame, as_of: AsOf) -> DataFrame:
    """ERP locations: hyphens removed from ids, country names standardized."""
    return erp_loc_a101.select(
        strip_separators("cid").alias("cid"),
        standardize_country("cntry").alias("cntry"),
        as_of_literal(as_of).alias(AUDIT),
    )


def silver_categories(erp_px_cat_g1v2: DataFrame, as_of: AsOf) -> DataFrame:
    """The category lookup copied unchanged, with the load time."""
    return erp_px_cat_g1v2.select(
        "id", "cat", "subcat", "maintenance", as_of_literal(as_of).alias(AUDIT)
    )


SILVER_MODELS = {
    "crm_cust_info": silver_customers,
    "crm_prd_info": silver_products,
    "crm_sales_details": silver_sales,
    "erp_cust_az12": silver_demographics,
    "erp_loc_a101": silver_locations,
    "erp_px_cat_g1v2": silver_categories,
}


def without_audit(df: DataFrame) -> DataFrame:
    return df.drop(AUDIT)


__all__ = [
    "SILVER_MODELS",
    "silver_categories",
    "silver_customers",
    "silver_demographics",
    "silver_locations",
    "silver_products",
    "silver_sales",
    "without_audit",
]

