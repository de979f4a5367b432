-- Rows, distinct rows and repeats of each raw table.
SELECT table_name, rows, distinct_rows, rows - distinct_rows AS repeated FROM (
SELECT 'devices' AS table_name, (SELECT count(*) FROM devices) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM devices)) AS distinct_rows
UNION ALL SELECT 'expenses', (SELECT count(*) FROM expenses), (SELECT count(*) FROM (SELECT DISTINCT * FROM expenses))
UNION ALL SELECT 'revenue', (SELECT count(*) FROM revenue), (SELECT count(*) FROM (SELECT DISTINCT * FROM revenue))
UNION ALL SELECT 'reviews', (SELECT count(*) FROM reviews), (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews))
UNION ALL SELECT 'attendance', (SELECT count(*) FROM attendance), (SELECT count(*) FROM (SELECT DISTINCT * FROM attendance))
UNION ALL SELECT 'employees', (SELECT count(*) FROM employees), (SELECT count(*) FROM (SELECT DISTINCT * FROM employees))
UNION ALL SELECT 'campaigns', (SELECT count(*) FROM campaigns), (SELECT count(*) FROM (SELECT DISTINCT * FROM campaigns))
UNION ALL SELECT 'stores', (SELECT count(*) FROM stores), (SELECT count(*) FROM (SELECT DISTINCT * FROM stores))
UNION ALL SELECT 'store_sales', (SELECT count(*) FROM store_sales), (SELECT count(*) FROM (SELECT DISTINCT * FROM store_sales))
) t
