-- Final store_sales after every captured change: live distinct raw rows (net count above 0), cleaned.
WITH ch AS (
  SELECT DISTINCT batch_id, action,
         json_extract_string(row_json, '$.sales_id') AS sales_id,
         json_extract_string(row_json, '$.store_id') AS store_id,
         json_extract_string(row_json, '$.product') AS product,
         TRY_CAST(json_extract_string(row_json, '$.quantity_sold') AS BIGINT) AS quantity_sold,
         TRY_CAST(json_extract_string(row_json, '$.sale_price') AS DOUBLE) AS sale_price,
         TRY_CAST(json_extract_string(row_json, '$.total_sale') AS DOUBLE) AS total_sale,
         json_extract_string(row_json, '$.payment_method') AS payment_method,
         TRY_CAST(json_extract_string(row_json, '$.sale_date') AS DATE) AS sale_date
  FROM change_log WHERE feed = 'store_sales'),
ent AS (
  SELECT sales_id, store_id, product, quantity_sold, sale_price, total_sale, payment_method, sale_date, 1 AS w, true AS is_base, false AS is_delete FROM store_sales
  UNION ALL
  SELECT sales_id, store_id, product, quantity_sold, sale_price, total_sale, payment_method, sale_date, CASE WHEN action = 'DELETE' THEN -1 ELSE 1 END, false, action = 'DELETE' FROM ch),
net AS (
  SELECT sales_id, store_id, product, quantity_sold, sale_price, total_sale, payment_method, sale_date, sum(w) AS net, sum(CASE WHEN is_base THEN w ELSE 0 END) AS base_copies,
         bool_or(is_delete) AS deleted
  FROM ent GROUP BY ALL)
SELECT sales_id, store_id, product, quantity_sold, CAST(round(sale_price) AS BIGINT) AS sale_price, CAST(round(total_sale) AS BIGINT) AS total_sale, payment_method, sale_date
FROM net
WHERE net > 0 AND sales_id IS NOT NULL AND store_id IS NOT NULL AND product IS NOT NULL AND quantity_sold IS NOT NULL AND sale_price IS NOT NULL AND total_sale IS NOT NULL AND payment_method IS NOT NULL AND sale_date IS NOT NULL
