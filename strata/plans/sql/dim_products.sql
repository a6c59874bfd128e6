-- Product dimension: independent DuckDB statement of what the report returns.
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
s_categories AS (
    SELECT id, cat, subcat, maintenance, TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date FROM erp_px_cat_g1v2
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
)
SELECT * FROM dim_products
