-- Newest raw row per customer id: independent DuckDB statement of what the report returns.
-- Tables are read under their own names; the check time is TIMESTAMP '2026-01-01 00:00:00'.
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gender, cst_create_date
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
