-- Products that share orders: independent DuckDB statement of what the report returns.
WITH baskets AS (
    SELECT DISTINCT upper(rtrim(sls_ord_num, ' ')) AS number, upper(rtrim(sls_prd_key, ' ')) AS product
    FROM crm_sales_details WHERE sls_prd_key IS NOT NULL
), counts AS (
    SELECT product, count(*) AS orders FROM baskets GROUP BY product
), pairs AS (
    SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders_together
    FROM baskets AS a JOIN baskets AS b ON a.number = b.number AND a.product < b.product GROUP BY 1, 2
)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       orders_together * (SELECT count(DISTINCT number) FROM baskets) / (a.orders * b.orders) AS lift
FROM pairs JOIN counts AS a ON a.product = product_a JOIN counts AS b ON b.product = product_b
