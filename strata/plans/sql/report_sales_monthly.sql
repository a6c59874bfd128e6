-- Sales per month: independent DuckDB statement of what the report returns.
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
, months AS (
    SELECT date_trunc('month', sls_order_date) AS month,
           count(DISTINCT upper(rtrim(sls_ord_num, ' '))) AS orders,
           count(DISTINCT sls_cust_id) AS customers,
           CAST(sum(sls_quantity) AS BIGINT) AS quantity,
           CAST(sum(sls_sales) AS BIGINT) AS sales_amount
    FROM s_sales GROUP BY 1
)
SELECT CAST(m.month AS DATE) AS month, m.orders, m.customers, m.quantity, m.sales_amount,
       CAST((SELECT sum(e.sales_amount) FROM months AS e
             WHERE year(e.month) = year(m.month) AND e.month <= m.month) AS BIGINT) AS year_to_date,
       b.sales_amount AS year_before
FROM months AS m
LEFT JOIN months AS b ON b.month + INTERVAL 1 YEAR = m.month
