-- Implausible raw order dates: independent DuckDB statement of what the report returns.
-- Tables are read under their own names; the check time is TIMESTAMP '2026-01-01 00:00:00'.
SELECT sls_ord_num, nullif(sls_order_date, 0) AS sls_order_date
FROM crm_sales_details
WHERE sls_order_date <= 0
   OR length(CAST(sls_order_date AS VARCHAR)) <> 8
   OR sls_order_date > 20300101
   OR sls_order_date < 20000101
