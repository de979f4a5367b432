-- True revenue and sales totals per store and month.
WITH sales AS (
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
r AS (SELECT store_id, CAST(date_trunc('month', revenue_date) AS DATE) AS month, sum(revenue_amount) AS total_revenue
      FROM rev WHERE store_id IS NOT NULL AND revenue_date IS NOT NULL GROUP BY ALL),
s AS (SELECT store_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, CAST(sum(total_sale) AS BIGINT) AS total_sale
      FROM sales WHERE store_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL)
SELECT coalesce(r.store_id, s.store_id) AS store_id, coalesce(r.month, s.month) AS month,
       CAST(r.total_revenue AS DOUBLE) AS total_revenue, s.total_sale
FROM r FULL OUTER JOIN s ON r.store_id = s.store_id AND r.month = s.month
