-- Keys 1..n over distinct customer ids: independent DuckDB statement of what the report returns.
-- Tables are read under their own names; the check time is TIMESTAMP '2026-01-01 00:00:00'.
SELECT cst_id, CAST(row_number() OVER (ORDER BY cst_id) AS BIGINT) AS customer_key
FROM (SELECT DISTINCT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL) AS ids
