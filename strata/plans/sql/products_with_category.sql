-- Product versions with category attributes: independent DuckDB statement of what the report returns.
-- Tables are read under their own names; the check time is TIMESTAMP '2026-01-01 00:00:00'.
SELECT p.prd_id, p.cat_id, c.cat, c.subcat, c.maintenance
FROM (SELECT prd_id, replace(substring(prd_key, 1, 5), '-', '_') AS cat_id FROM crm_prd_info) AS p
LEFT JOIN erp_px_cat_g1v2 AS c ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(c.id, ' '))
