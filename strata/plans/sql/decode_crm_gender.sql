-- CRM gender labels: independent DuckDB statement of what the report returns.
-- Tables are read under their own names; the check time is TIMESTAMP '2026-01-01 00:00:00'.
SELECT raw_value, CASE upper(trim(raw_value, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'Unknown' END AS label, row_count
FROM (SELECT cst_gender AS raw_value, CAST(count(*) AS BIGINT) AS row_count FROM crm_cust_info GROUP BY cst_gender) AS v
