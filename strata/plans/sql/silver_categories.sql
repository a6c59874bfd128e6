-- Category lookup as silver holds it: independent DuckDB statement of what the report returns.
-- Tables are read under their own names; the check time is TIMESTAMP '2026-01-01 00:00:00'.
WITH
s_categories AS (
    SELECT id, cat, subcat, maintenance, TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date FROM erp_px_cat_g1v2
)
SELECT * FROM s_categories
