-- Product version costs with the previous version's: independent DuckDB statement of what the report returns.
-- Tables are read under their own names; the check time is TIMESTAMP '2026-01-01 00:00:00'.
SELECT
    prd_key,
    substring(prd_key, 7) AS product_number,
    prd_id,
    prd_start_date AS valid_from,
    lead(prd_start_date) OVER w - 1 AS valid_to,
    coalesce(prd_cost, 0) AS cost,
    lag(coalesce(prd_cost, 0)) OVER w AS previous_cost,
    coalesce(prd_cost, 0) - lag(coalesce(prd_cost, 0)) OVER w AS cost_change
FROM crm_prd_info
WINDOW w AS (PARTITION BY prd_key ORDER BY prd_start_date ASC NULLS FIRST, prd_id ASC NULLS FIRST)
