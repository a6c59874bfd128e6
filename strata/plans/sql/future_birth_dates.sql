-- Birth dates after the check time: independent DuckDB statement of what the report returns.
-- Tables are read under their own names; the check time is TIMESTAMP '2026-01-01 00:00:00'.
SELECT cid, bdate FROM erp_cust_az12 WHERE CAST(bdate AS TIMESTAMP) > TIMESTAMP '2026-01-01 00:00:00'
