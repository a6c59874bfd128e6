-- Product versions with missing or negative cost: independent DuckDB statement of what the report returns.
-- Tables are read under their own names; the check time is TIMESTAMP '2026-01-01 00:00:00'.
SELECT * FROM crm_prd_info WHERE prd_cost IS NULL OR prd_cost < 0
