-- Natural keys repeated by the dimension joins: independent DuckDB statement of what the report returns.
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
s_categories AS (
    SELECT id, cat, subcat, maintenance, TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date FROM erp_px_cat_g1v2
),
customers_joined AS (
    SELECT c.*, d.bdate AS erp_bdate, d.gen AS erp_gender, l.cntry AS erp_country
    FROM s_customers AS c
    LEFT JOIN s_demographics AS d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
    LEFT JOIN s_locations AS l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))
),
current_products AS (
    SELECT
        p.prd_id AS product_id,
        p.prd_key AS product_number,
        p.prd_nm AS product_name,
        p.cat_id AS category_id,
        c.cat AS category,
        c.subcat AS subcategory,
        c.maintenance,
        p.prd_cost AS product_cost,
        p.prd_line AS product_line,
        p.prd_start_date AS start_date
    FROM s_products AS p
    LEFT JOIN s_categories AS c ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(c.id, ' '))
    WHERE p.prd_end_date IS NULL
)
SELECT 'dim_customers' AS dimension, CAST(cst_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS row_count
FROM customers_joined
GROUP BY cst_id
HAVING count(*) > 1
UNION ALL
SELECT 'dim_products' AS dimension, upper(rtrim(product_number, ' ')) AS key_value, CAST(count(*) AS BIGINT) AS row_count
FROM current_products
GROUP BY upper(rtrim(product_number, ' '))
HAVING count(*) > 1
