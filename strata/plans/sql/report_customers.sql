-- Customers scored by their orders: independent DuckDB statement of what the report returns.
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
, ids AS (
    SELECT DISTINCT cst_id AS id FROM crm_cust_info WHERE cst_id IS NOT NULL
), bought AS (
    SELECT id, max(sls_order_date) AS last_order_date, count(DISTINCT upper(rtrim(sls_ord_num, ' '))) AS orders,
           CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS amount
    FROM s_sales JOIN ids ON id = sls_cust_id GROUP BY id
), scored AS (
    SELECT *, count(*) OVER () AS n,
           rank() OVER (ORDER BY last_order_date NULLS FIRST) - 1 AS r,
           rank() OVER (ORDER BY orders) - 1 AS f,
           rank() OVER (ORDER BY amount) - 1 AS m
    FROM bought
)
SELECT ids.id AS customer_id, last_order_date, coalesce(orders, 0) AS orders, coalesce(amount, 0) AS sales_amount,
       CAST(1 + 5 * r // n AS INTEGER) AS recency_score, CAST(1 + 5 * f // n AS INTEGER) AS frequency_score,
       CAST(1 + 5 * m // n AS INTEGER) AS monetary_score
FROM ids LEFT JOIN scored ON scored.id = ids.id
