-- Costs with NULL as zero: independent DuckDB statement of what the report returns.
-- Tables are read under their own names; the check time is TIMESTAMP '2026-01-01 00:00:00'.
SELECT prd_id, coalesce(prd_cost, 0) AS prd_cost FROM crm_prd_info
