-- Days between orders per year: independent DuckDB statement of what the report returns.
-- Tables are read under their own names; the check time is TIMESTAMP '2026-01-01 00:00:00'.
WITH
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
)
, orders AS (
    SELECT sls_cust_id AS id, upper(rtrim(sls_ord_num, ' ')) AS number, min(sls_order_date) AS day
    FROM s_sales WHERE sls_cust_id IS NOT NULL GROUP BY 1, 2 HAVING min(sls_order_date) IS NOT NULL
), gaps AS (
    SELECT id, day, day - lag(day) OVER (PARTITION BY id ORDER BY day) AS days FROM orders
)
SELECT CAST(year(day) AS INTEGER) AS order_year, count(DISTINCT id) AS customers, count(*) AS intervals,
       min(days) AS min_days, max(days) AS max_days, avg(days) AS average_days, median(days) AS median_days
FROM gaps WHERE days IS NOT NULL GROUP BY 1
