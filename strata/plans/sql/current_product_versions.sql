-- Current version per raw product key: independent DuckDB statement of what the report returns.
-- Tables are read under their own names; the check time is TIMESTAMP '2026-01-01 00:00:00'.
SELECT prd_key, substring(prd_key, 7) AS product_number, prd_id, prd_start_date
FROM (
    SELECT prd_key, prd_id, prd_start_date,
           row_number() OVER (PARTITION BY prd_key ORDER BY prd_start_date DESC NULLS LAST, prd_id DESC) AS newest
    FROM crm_prd_info
) AS ranked
WHERE newest = 1
