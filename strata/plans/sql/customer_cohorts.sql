-- Customers by first-order year across order years: independent DuckDB statement of what the report returns.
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
, per_year AS (
    SELECT sls_cust_id, CAST(year(sls_order_date) AS INTEGER) AS order_year,
           count(*) AS lines, sum(sls_sales) AS amount
    FROM s_sales
    WHERE sls_cust_id IS NOT NULL AND sls_order_date IS NOT NULL
    GROUP BY sls_cust_id, year(sls_order_date)
), first_year AS (
    SELECT sls_cust_id, min(order_year) AS cohort_year FROM per_year GROUP BY sls_cust_id
)
SELECT f.cohort_year, p.order_year,
       CAST(count(*) AS BIGINT) AS customers,
       CAST(sum(p.lines) AS BIGINT) AS lines,
       CAST(sum(p.amount) AS BIGINT) AS sales_amount
FROM per_year AS p
JOIN first_year AS f ON f.sls_cust_id = p.sls_cust_id
GROUP BY f.cohort_year, p.order_year
