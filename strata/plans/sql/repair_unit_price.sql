-- Repaired unit prices: independent DuckDB statement of what the report returns.
-- Tables are read under their own names; the check time is TIMESTAMP '2026-01-01 00:00:00'.
SELECT sls_ord_num, sls_prd_key, sls_sales, sls_quantity, sls_price,
    CASE WHEN sls_price IS NULL OR sls_price <= 0
         THEN CAST(sls_sales // nullif(sls_quantity, 0) AS INTEGER) ELSE sls_price END AS new_price
FROM crm_sales_details
