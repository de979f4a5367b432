-- Store performance by the literal fan-out join of revenue lines and sales lines.
WITH stores_f AS (
  SELECT city,
         regexp_replace(regexp_replace(regexp_replace(contact_info, '^\s+|\s+$', '', 'g'),
                                       'x[0-9]{1,5}$', ''), '^(001-|\+1-)', '') AS contact_info,
         nullif(regexp_extract(contact_info, 'x([0-9]{1,5})$', 1), '') AS extension,
         region, store_id, store_manager, store_name
  FROM stores
  WHERE store_id IS NOT NULL AND store_name IS NOT NULL AND city IS NOT NULL AND region IS NOT NULL
    AND store_manager IS NOT NULL AND contact_info IS NOT NULL),
sales AS (
  SELECT sales_id, store_id, product, quantity_sold,
         CAST(round(sale_price) AS BIGINT) AS sale_price, CAST(round(total_sale) AS BIGINT) AS total_sale,
         payment_method, sale_date
  FROM (SELECT DISTINCT * FROM store_sales) s
  WHERE sales_id IS NOT NULL AND store_id IS NOT NULL AND product IS NOT NULL
    AND quantity_sold IS NOT NULL AND sale_price IS NOT NULL AND total_sale IS NOT NULL
    AND payment_method IS NOT NULL AND sale_date IS NOT NULL),
rev_t AS (SELECT *, regexp_replace(revenue_amount, '^\s+|\s+$', '', 'g') AS txt FROM revenue),
rev_v AS (
  SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   OR txt = 'NaN' THEN TRY_CAST(txt AS DOUBLE) END AS num FROM rev_t),
rev AS (
  SELECT revenue_id, store_id,
         CASE WHEN num IS NULL THEN 0.0 WHEN isnan(num) OR num > 10000 THEN 10000.0 ELSE num END
           AS revenue_amount,
         revenue_date, region
  FROM rev_v),
masked AS (SELECT city, 'XXX-XXX-' || right(contact_info, 4) AS contact_info, extension, region,
                  store_id, store_manager, store_name FROM stores_f),
perf AS (
  SELECT m.store_id, m.city, m.store_manager, m.store_name, m.contact_info, m.extension,
         CAST(sum(r.revenue_amount) AS DOUBLE) AS total_revenue, CAST(sum(s.total_sale) AS BIGINT) AS total_sale
  FROM rev r LEFT JOIN masked m ON r.store_id = m.store_id LEFT JOIN sales s ON r.store_id = s.store_id
  GROUP BY m.store_id, m.city, m.store_manager, m.store_name, m.contact_info, m.extension)
SELECT * FROM perf
