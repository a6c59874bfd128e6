-- Raw product keys split: independent DuckDB statement of what the report returns.
-- Tables are read under their own names; the check time is TIMESTAMP '2026-01-01 00:00:00'.
SELECT prd_id, replace(substring(prd_key, 1, 5), '-', '_') AS cat_id, substring(prd_key, 7) AS product_number
FROM crm_prd_info
