-- Cleaned ERP locations: independent DuckDB statement of what the report returns.
-- Tables are read under their own names; the check time is TIMESTAMP '2026-01-01 00:00:00'.
WITH
s_locations AS (
    SELECT
        replace(cid, '-', '') AS cid,
        CASE WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
             WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
             WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'Unknown'
             ELSE trim(cntry, ' ') END AS cntry,
        TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
    FROM erp_loc_a101
)
SELECT * FROM s_locations
