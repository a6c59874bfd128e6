-- Derived category ids without a lookup row: independent DuckDB statement of what the report returns.
-- Tables are read under their own names; the check time is TIMESTAMP '2026-01-01 00:00:00'.
SELECT cat_id, CAST(count(*) AS BIGINT) AS product_rows, CAST(count(DISTINCT prd_key) AS BIGINT) AS product_keys
FROM (SELECT replace(substring(prd_key, 1, 5), '-', '_') AS cat_id, prd_key FROM crm_prd_info) AS p
WHERE NOT EXISTS (SELECT 1 FROM erp_px_cat_g1v2 AS c WHERE upper(rtrim(c.id, ' ')) = upper(rtrim(p.cat_id, ' ')))
GROUP BY cat_id
