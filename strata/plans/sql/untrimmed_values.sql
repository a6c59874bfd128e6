-- Values with a leading space: independent DuckDB statement of what the report returns.
-- Tables are read under their own names; the check time is TIMESTAMP '2026-01-01 00:00:00'.
SELECT table_name, column_name, value, CAST(count(*) AS BIGINT) AS row_count
FROM (
SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, cst_firstname AS value FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_lastname' AS column_name, cst_lastname AS value FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, cst_marital_status AS value FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_gender' AS column_name, cst_gender AS value FROM crm_cust_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_nm' AS column_name, prd_nm AS value FROM crm_prd_info
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_ord_num' AS column_name, sls_ord_num AS value FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_prd_key' AS column_name, sls_prd_key AS value FROM crm_sales_details
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'cat' AS column_name, cat AS value FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'subcat' AS column_name, subcat AS value FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'maintenance' AS column_name, maintenance AS value FROM erp_px_cat_g1v2
) AS cells
WHERE starts_with(value, ' ') AND ltrim(value, ' ') <> ''
GROUP BY table_name, column_name, value
