-- Customer dimension: independent DuckDB statement of what the report returns.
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
),
s_locations AS (
    SELECT
        replace(cid, '-', '') AS cid,
        CASE WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
             WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
             WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'Unknown'
             ELSE trim(cntry, ' ') END AS cntry,
        TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
    FROM erp_loc_a101
),
customers_joined AS (
    SELECT c.*, d.bdate AS erp_bdate, d.gen AS erp_gender, l.cntry AS erp_country
    FROM s_customers AS c
    LEFT JOIN s_demographics AS d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
    LEFT JOIN s_locations AS l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))
),
dim_customers AS (
    SELECT
        CAST(row_number() OVER (
            ORDER BY customer_id ASC NULLS FIRST, customer_id ASC NULLS FIRST, customer_number ASC NULLS FIRST,
                     first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, marital_status ASC NULLS FIRST,
                     country ASC NULLS FIRST, gender ASC NULLS FIRST, birth_date ASC NULLS FIRST,
                     create_date ASC NULLS FIRST
        ) AS BIGINT) AS customer_key,
        *
    FROM (
        SELECT
            cst_id AS customer_id,
            cst_key AS customer_number,
            cst_firstname AS first_name,
            cst_lastname AS last_name,
            cst_marital_status AS marital_status,
            erp_country AS country,
            coalesce(nullif(cst_gender, 'Unknown'), erp_gender, 'Unknown') AS gender,
            erp_bdate AS birth_date,
            cst_create_date AS create_date
        FROM customers_joined
    ) AS rows_
)
SELECT * FROM dim_customers
