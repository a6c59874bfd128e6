-- Rebuilt validity end dates: independent DuckDB statement of what the report returns.
-- Tables are read under their own names; the check time is TIMESTAMP '2026-01-01 00:00:00'.
SELECT prd_id, prd_key, prd_start_date,
       lead(prd_start_date) OVER (PARTITION BY prd_key ORDER BY prd_start_date ASC NULLS FIRST, prd_id ASC NULLS FIRST) - 1
           AS valid_to
FROM crm_prd_info
