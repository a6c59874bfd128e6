-- Cleaned ERP demographics: independent DuckDB statement of what the report returns.
-- Tables are read under their own names; the check time is TIMESTAMP '2026-01-01 00:00:00'.
WITH
s_demographics AS (
    SELECT
        CASE WHEN upper(substring(cid, 1, 3)) = 'NAS' THEN substring(cid, 4) ELSE cid END AS cid,
        CASE WHEN CAST(bdate AS TIMESTAMP) <= TIMESTAMP '2026-01-01 00:00:00' THEN bdate END AS bdate,
        CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
             WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male'
             ELSE 'Unknown' END AS gen,
        TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
    FROM erp_cust_az12
)
SELECT * FROM s_demographics
