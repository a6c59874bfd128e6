-- ERP gender labels: independent DuckDB statement of what the report returns.
-- Tables are read under their own names; the check time is TIMESTAMP '2026-01-01 00:00:00'.
SELECT raw_value, CASE WHEN upper(trim(raw_value, ' ')) IN ('F', 'FEMALE') THEN 'Female' WHEN upper(trim(raw_value, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'Unknown' END AS label, row_count
FROM (SELECT gen AS raw_value, CAST(count(*) AS BIGINT) AS row_count FROM erp_cust_az12 GROUP BY gen) AS v
