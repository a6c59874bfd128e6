-- Raw order dates parsed, impossible ones NULL: independent DuckDB statement of what the report returns.
-- Tables are read under their own names; the check time is TIMESTAMP '2026-01-01 00:00:00'.
SELECT raw_value,
    CASE WHEN raw_value = 0 OR length(CAST(raw_value AS VARCHAR)) <> 8 THEN NULL
         ELSE CAST(try_strptime(CAST(raw_value AS VARCHAR), '%Y%m%d') AS DATE) END AS order_date,
    row_count
FROM (SELECT sls_order_date AS raw_value, CAST(count(*) AS BIGINT) AS row_count FROM crm_sales_details GROUP BY sls_order_date) AS v
