-- Repaired line amounts: independent DuckDB statement of what the report returns.
-- Tables are read under their own names; the check time is TIMESTAMP '2026-01-01 00:00:00'.
SELECT sls_ord_num, sls_prd_key, sls_sales, sls_quantity, sls_price,
    CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price)
         THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS new_sales
FROM crm_sales_details
