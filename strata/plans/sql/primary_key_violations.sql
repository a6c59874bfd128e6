-- Repeated or NULL primary keys: independent DuckDB statement of what the report returns.
-- Tables are read under their own names; the check time is TIMESTAMP '2026-01-01 00:00:00'.
SELECT 'crm_cust_info' AS table_name, key_value, CAST(count(*) AS BIGINT) AS row_count
FROM (SELECT CAST(cst_id AS VARCHAR) AS key_value FROM crm_cust_info) AS k
GROUP BY key_value
HAVING count(*) > 1 OR key_value IS NULL
UNION ALL
SELECT 'crm_prd_info' AS table_name, key_value, CAST(count(*) AS BIGINT) AS row_count
FROM (SELECT CAST(prd_id AS VARCHAR) AS key_value FROM crm_prd_info) AS k
GROUP BY key_value
HAVING count(*) > 1 OR key_value IS NULL
UNION ALL
SELECT 'erp_cust_az12' AS table_name, key_value, CAST(count(*) AS BIGINT) AS row_count
FROM (SELECT upper(rtrim(cid, ' ')) AS key_value FROM erp_cust_az12) AS k
GROUP BY key_value
HAVING count(*) > 1 OR key_value IS NULL
UNION ALL
SELECT 'erp_loc_a101' AS table_name, key_value, CAST(count(*) AS BIGINT) AS row_count
FROM (SELECT upper(rtrim(cid, ' ')) AS key_value FROM erp_loc_a101) AS k
GROUP BY key_value
HAVING count(*) > 1 OR key_value IS NULL
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, key_value, CAST(count(*) AS BIGINT) AS row_count
FROM (SELECT upper(rtrim(id, ' ')) AS key_value FROM erp_px_cat_g1v2) AS k
GROUP BY key_value
HAVING count(*) > 1 OR key_value IS NULL
