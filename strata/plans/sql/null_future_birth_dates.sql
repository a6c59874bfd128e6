-- Birth dates with future ones cleared: independent DuckDB statement of what the report returns.
-- Tables are read under their own names; the check time is TIMESTAMP '2026-01-01 00:00:00'.
SELECT cid, CASE WHEN CAST(bdate AS TIMESTAMP) <= TIMESTAMP '2026-01-01 00:00:00' THEN bdate END AS bdate FROM erp_cust_az12
