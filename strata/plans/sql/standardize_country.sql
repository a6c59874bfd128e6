-- Standardized countries: independent DuckDB statement of what the report returns.
-- Tables are read under their own names; the check time is TIMESTAMP '2026-01-01 00:00:00'.
SELECT raw_value,
    CASE WHEN upper(trim(raw_value, ' ')) = 'DE' THEN 'Germany'
         WHEN upper(trim(raw_value, ' ')) IN ('US', 'USA') THEN 'United States'
         WHEN raw_value IS NULL OR trim(raw_value, ' ') = '' THEN 'Unknown'
         ELSE trim(raw_value, ' ') END AS country,
    row_count
FROM (SELECT cntry AS raw_value, CAST(count(*) AS BIGINT) AS row_count FROM erp_loc_a101 GROUP BY cntry) AS v
