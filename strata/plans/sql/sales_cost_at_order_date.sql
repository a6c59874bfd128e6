-- Sales lines costed at the valid product version: independent DuckDB statement of what the report returns.
-- Tables are read under their own names; the check time is TIMESTAMP '2026-01-01 00:00:00'.
WITH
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
s_costed AS (
    SELECT
        s.*,
        (
            SELECT first(struct_pack(id := p.prd_id, cost := p.prd_cost) ORDER BY p.prd_start_date DESC NULLS LAST, p.prd_id DESC)
            FROM s_products AS p
            WHERE upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.prd_key, ' '))
              AND (p.prd_start_date IS NULL OR p.prd_start_date <= s.sls_order_date)
              AND (p.prd_end_date IS NULL OR s.sls_order_date <= p.prd_end_date)
              AND s.sls_order_date IS NOT NULL
        ) AS v
    FROM s_sales AS s
)
SELECT
    sls_ord_num AS order_number,
    sls_prd_key AS product_number,
    sls_order_date AS order_date,
    v.id AS version_id,
    v.cost AS version_cost,
    sls_quantity AS quantity,
    sls_sales AS sales_amount,
    CAST(sls_quantity AS BIGINT) * v.cost AS line_cost,
    CAST(sls_sales AS BIGINT) - CAST(sls_quantity AS BIGINT) * v.cost AS margin
FROM s_costed
