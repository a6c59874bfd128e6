-- Location ids without hyphens: independent DuckDB statement of what the report returns.
-- Tables are read under their own names; the check time is TIMESTAMP '2026-01-01 00:00:00'.
SELECT raw_value, replace(raw_value, '-', '') AS cid, row_count
FROM (SELECT cid AS raw_value, CAST(count(*) AS BIGINT) AS row_count FROM erp_loc_a101 GROUP BY cid) AS v
