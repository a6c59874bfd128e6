-- Order-to-shipment delay per category: independent DuckDB statement of what the report returns.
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
),
dim_products AS (
    SELECT
        CAST(row_number() OVER (
            ORDER BY start_date ASC NULLS FIRST, product_number ASC NULLS FIRST, product_id ASC NULLS FIRST,
                     product_number ASC NULLS FIRST, product_name ASC NULLS FIRST, category_id ASC NULLS FIRST,
                     category ASC NULLS FIRST, subcategory ASC NULLS FIRST, maintenance ASC NULLS FIRST,
                     product_cost ASC NULLS FIRST, product_line ASC NULLS FIRST, start_date ASC NULLS FIRST
        ) AS BIGINT) AS product_key,
        *
    FROM current_products
),
fact_sales AS (
    SELECT
        s.sls_ord_num AS order_number,
        p.product_key,
        c.customer_key,
        s.sls_order_date AS order_date,
        s.sls_ship_date AS shipping_date,
        s.sls_due_date AS due_date,
        s.sls_sales AS sales_amount,
        s.sls_quantity AS quantity,
        s.sls_price AS price
    FROM s_sales AS s
    LEFT JOIN dim_products AS p ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.product_number, ' '))
    LEFT JOIN dim_customers AS c ON s.sls_cust_id = c.customer_id
)
SELECT
    p.category,
    CAST(count(*) AS BIGINT) AS lines,
    CAST(sum(f.shipping_date - f.order_date) FILTER (WHERE f.shipping_date >= f.order_date) AS BIGINT) AS total_days_to_ship,
    max(f.shipping_date - f.order_date) FILTER (WHERE f.shipping_date >= f.order_date) AS max_days_to_ship,
    CAST(count(*) FILTER (WHERE f.shipping_date - f.order_date > 7) AS BIGINT) AS late_lines,
    CAST(count(*) FILTER (WHERE f.shipping_date < f.order_date) AS BIGINT) AS early_lines
FROM fact_sales AS f
LEFT JOIN dim_products AS p ON p.product_key = f.product_key
WHERE f.order_date IS NOT NULL AND f.shipping_date IS NOT NULL
GROUP BY p.category
