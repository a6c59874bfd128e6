-- Products by revenue: independent DuckDB statement of what the report returns.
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
, sold AS (
    SELECT upper(rtrim(sls_prd_key, ' ')) AS number, count(DISTINCT upper(rtrim(sls_ord_num, ' '))) AS orders,
           count(DISTINCT sls_cust_id) AS customers, sum(sls_quantity) AS quantity, sum(sls_sales) AS amount,
           max(sls_order_date) AS last_order_date
    FROM s_sales WHERE sls_prd_key IS NOT NULL GROUP BY 1
), catalog AS (
    SELECT DISTINCT upper(rtrim(substr(prd_key, 7), ' ')) AS number FROM crm_prd_info
), every AS (
    SELECT coalesce(s.number, c.number) AS product_number, c.number IS NOT NULL AS in_catalog,
           coalesce(orders, 0) AS orders, coalesce(customers, 0) AS customers,
           CAST(coalesce(quantity, 0) AS BIGINT) AS quantity, CAST(coalesce(amount, 0) AS BIGINT) AS sales_amount,
           last_order_date
    FROM sold AS s FULL JOIN catalog AS c ON s.number = c.number
)
SELECT *, rank() OVER (ORDER BY sales_amount DESC) AS sales_rank,
       sum(sales_amount) OVER (ORDER BY sales_amount DESC) / nullif(sum(sales_amount) OVER (), 0) AS cumulative_share
FROM every
