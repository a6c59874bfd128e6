-- References that will not join: independent DuckDB statement of what the report returns.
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
s_products AS (
    SELECT
        prd_id,
        replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
        substring(prd_key, 7) AS prd_key,
        prd_nm,
        coalesce(prd_cost, 0) AS prd_cost,
        CASE upper(trim(prd_line, ' '))
            WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring'
            ELSE 'Unknown' END AS prd_line,
        prd_start_date,
        lead(prd_start_date) OVER (
            PARTITION BY prd_key ORDER BY prd_start_date ASC NULLS FIRST, prd_id ASC NULLS FIRST
        ) - 1 AS prd_end_date,
        TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
    FROM crm_prd_info
),
s_sales AS (
    SELECT
        sls_ord_num,
        sls_prd_key,
        sls_cust_id,
        CASE WHEN sls_order_date = 0 OR length(CAST(sls_order_date AS VARCHAR)) <> 8 THEN NULL
             ELSE CAST(try_strptime(CAST(sls_order_date AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_date,
        sls_ship_date,
        sls_due_date,
        CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price)
             THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS sls_sales,
        sls_quantity,
        CASE WHEN sls_price IS NULL OR sls_price <= 0
             THEN CAST(sls_sales // nullif(sls_quantity, 0) AS INTEGER) ELSE sls_price END AS sls_price,
        TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
    FROM crm_sales_details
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
)
SELECT 'demographics_customer' AS "check", cid AS ref_value, CAST(count(*) AS BIGINT) AS row_count
FROM s_demographics
WHERE cid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s_customers AS c WHERE upper(rtrim(c.cst_key, ' ')) = upper(rtrim(s_demographics.cid, ' ')))
GROUP BY cid
UNION ALL
SELECT 'location_customer', cid, CAST(count(*) AS BIGINT)
FROM s_locations
WHERE cid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s_customers AS c WHERE upper(rtrim(c.cst_key, ' ')) = upper(rtrim(s_locations.cid, ' ')))
GROUP BY cid
UNION ALL
SELECT 'sales_customer', CAST(sls_cust_id AS VARCHAR), CAST(count(*) AS BIGINT)
FROM s_sales
WHERE sls_cust_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s_customers AS c WHERE c.cst_id = s_sales.sls_cust_id)
GROUP BY sls_cust_id
UNION ALL
SELECT 'sales_product', sls_prd_key, CAST(count(*) AS BIGINT)
FROM s_sales
WHERE sls_prd_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s_products AS p WHERE upper(rtrim(p.prd_key, ' ')) = upper(rtrim(s_sales.sls_prd_key, ' ')))
GROUP BY sls_prd_key
