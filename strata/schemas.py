"""Declared schemas of the bronze, silver and gold tables.

Schemas are fixed and never inferred.  Every column is nullable.  Text columns
hold at most ``MAX_TEXT_LENGTH`` characters in bronze.
"""

from __future__ import annotations

from pyspark.sql import types as T

MAX_TEXT_LENGTH = 50


def _schema(ddl: str) -> T.StructType:
    fields = []
    types = {
        "STRING": T.StringType(),
        "INT": T.IntegerType(),
        "BIGINT": T.LongType(),
        "DOUBLE": T.DoubleType(),
        "DATE": T.DateType(),
        "TIMESTAMP_NTZ": T.TimestampNTZType(),
    }
    for part in ddl.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, types[kind], True))
    return T.StructType(fields)


# Bronze: typed, uncleaned copies of the six source files, in file column order.
BRONZE = {
    "crm_cust_info": _schema(
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_marital_status STRING, cst_gender STRING, cst_create_date DATE"
    ),
    "crm_prd_info": _schema(
        "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost INT, prd_line STRING, "
        "prd_start_date DATE, prd_end_date DATE"
    ),
    "crm_sales_details": _schema(
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_date INT, "
        "sls_ship_date DATE, sls_due_date DATE, sls_sales INT, sls_quantity INT, sls_price INT"
    ),
    "erp_cust_az12": _schema("cid STRING, bdate DATE, gen STRING"),
    "erp_loc_a101": _schema("cid STRING, cntry STRING"),
    "erp_px_cat_g1v2": _schema("id STRING, cat STRING, subcat STRING, maintenance STRING"),
}

# Silver: cleaned tables plus the audit column; products gain cat_id and sales
# carry a parsed order date.
SILVER = {
    "crm_cust_info": _schema(
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_marital_status STRING, cst_gender STRING, cst_create_date DATE, "
        "dwh_create_date TIMESTAMP_NTZ"
    ),
    "crm_prd_info": _schema(
        "prd_id BIGINT, cat_id STRING, prd_key STRING, prd_nm STRING, prd_cost INT, "
        "prd_line STRING, prd_start_date DATE, prd_end_date DATE, dwh_create_date TIMESTAMP_NTZ"
    ),
    "crm_sales_details": _schema(
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_date DATE, "
        "sls_ship_date DATE, sls_due_date DATE, sls_sales INT, sls_quantity INT, sls_price INT, "
        "dwh_create_date TIMESTAMP_NTZ"
    ),
    "erp_cust_az12": _schema("cid STRING, bdate DATE, gen STRING, dwh_create_date TIMESTAMP_NTZ"),
    "erp_loc_a101": _schema("cid STRING, cntry STRING, dwh_create_date TIMESTAMP_NTZ"),
    "erp_px_cat_g1v2": _schema(
        "id STRING, cat STRING, subcat STRING, maintenance STRING, dwh_create_date TIMESTAMP_NTZ"
    ),
}

# What users did on the web shop, one row per event.
EVENTS = _schema(
    "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING"
)

# Gold: the star schema.
GOLD = {
    "dim_customers": _schema(
        "customer_key BIGINT, customer_id BIGINT, customer_number STRING, first_name STRING, "
        "last_name STRING, marital_status STRING, country STRING, gender STRING, "
        "birth_date DATE, create_date DATE"
    ),
    "dim_products": _schema(
        "product_key BIGINT, product_id BIGINT, product_number STRING, product_name STRING, "
        "category_id STRING, category STRING, subcategory STRING, maintenance STRING, "
        "product_cost INT, product_line STRING, start_date DATE"
    ),
    "fact_sales": _schema(
        "order_number STRING, product_key BIGINT, customer_key BIGINT, order_date DATE, "
        "shipping_date DATE, due_date DATE, sales_amount INT, quantity INT, price INT"
    ),
}

# The six delivered source files, in load order, and the bronze table each feeds.
SOURCE_FILES = [
    ("cust_info.csv", "crm_cust_info"),
    ("prd_info.csv", "crm_prd_info"),
    ("sales_details.csv", "crm_sales_details"),
    ("CUST_AZ12.csv", "erp_cust_az12"),
    ("LOC_A101.csv", "erp_loc_a101"),
    ("PX_CAT_G1V2.csv", "erp_px_cat_g1v2"),
]

TABLE_ORDER = [table for _, table in SOURCE_FILES]
