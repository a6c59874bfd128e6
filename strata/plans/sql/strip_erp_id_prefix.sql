-- ERP ids without the NAS prefix: independent DuckDB statement of what the report returns.
-- Tables are read under their own names; the check time is TIMESTAMP '2026-01-01 00:00:00'.
SELECT raw_value,
    CASE WHEN upper(substring(raw_value, 1, 3)) = 'NAS' THEN substring(raw_value, 4) ELSE raw_value END AS cid,
    row_count
FROM (SELECT cid AS raw_value, CAST(count(*) AS BIGINT) AS row_count FROM erp_cust_az12 GROUP BY cid) AS v
