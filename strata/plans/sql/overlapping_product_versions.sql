WITH versions AS (
    SELECT
        prd_id,
        upper(rtrim(substr(prd_key, 7), ' ')) AS product_number,
        prd_start_date AS first_day,
        coalesce(prd_end_date, DATE '9999-12-31') AS last_day
    FROM crm_prd_info
    WHERE prd_start_date <= coalesce(prd_end_date, DATE '9999-12-31')
)
SELECT
    a.product_number,
    a.prd_id AS prd_id_a,
    b.prd_id AS prd_id_b,
    greatest(a.first_day, b.first_day) AS overlap_from,
    nullif(least(a.last_day, b.last_day), DATE '9999-12-31') AS overlap_to
FROM versions a
JOIN versions b ON a.product_number = b.product_number AND a.prd_id < b.prd_id
WHERE a.product_number <> '' AND a.first_day <= b.last_day AND b.first_day <= a.last_day
