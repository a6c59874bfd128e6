-- Product line names: independent DuckDB statement of what the report returns.
-- Tables are read under their own names; the check time is TIMESTAMP '2026-01-01 00:00:00'.
SELECT raw_value, CASE upper(trim(raw_value, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'Unknown' END AS label, row_count
FROM (SELECT prd_line AS raw_value, CAST(count(*) AS BIGINT) AS row_count FROM crm_prd_info GROUP BY prd_line) AS v
