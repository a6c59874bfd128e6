-- ERP demographics ids NOT IN CRM customer numbers: independent DuckDB statement of what the report returns.
-- Tables are read under their own names; the check time is TIMESTAMP '2026-01-01 00:00:00'.
WITH
s_customers AS (
    SELECT
        cst_id,
        cst_key,
        trim(cst_firstname, ' ') AS cst_firstname,
        trim(cst_lastname, ' ') AS cst_lastname,
        CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'Unknown' END
            AS cst_marital_status,
        CASE upper(trim(cst_gender, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'Unknown' END AS cst_gender,
        cst_create_date,
        TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY cst_id
            ORDER BY cst_create_date DESC NULLS LAST, cst_key DESC NULLS LAST, cst_firstname DESC NULLS LAST,
                     cst_lastname DESC NULLS LAST, cst_marital_status DESC NULLS LAST, cst_gender DESC NULLS LAST
        ) AS newest
        FROM crm_cust_info
        WHERE cst_id IS NOT NULL
    ) AS ranked
    WHERE newest = 1
),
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
SELECT cid, bdate, gen
FROM s_demographics
WHERE upper(rtrim(cid, ' ')) NOT IN (SELECT upper(rtrim(cst_key, ' ')) FROM s_customers)
