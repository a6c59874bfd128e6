-- Distinct raw code values with counts: independent DuckDB statement of what the report returns.
-- Tables are read under their own names; the check time is TIMESTAMP '2026-01-01 00:00:00'.
SELECT table_name, column_name, value, CAST(count(*) AS BIGINT) AS row_count
FROM (
SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, cst_marital_status AS value FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_gender' AS column_name, cst_gender AS value FROM crm_cust_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_line' AS column_name, prd_line AS value FROM crm_prd_info
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'gen' AS column_name, gen AS value FROM erp_cust_az12
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'cntry' AS column_name, cntry AS value FROM erp_loc_a101
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'cat' AS column_name, cat AS value FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'subcat' AS column_name, subcat AS value FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'maintenance' AS column_name, maintenance AS value FROM erp_px_cat_g1v2
) AS cells
GROUP BY table_name, column_name, value
