-- Ten stores with the highest sales amount.
WITH sales AS (
  SELECT sales_id, store_id, product, quantity_sold,
         CAST(round(sale_price) AS BIGINT) AS sale_price, CAST(round(total_sale) AS BIGINT) AS total_sale,
         payment_method, sale_date
  FROM (SELECT DISTINCT * FROM store_sales) s
  WHERE sales_id IS NOT NULL AND store_id IS NOT NULL AND product IS NOT NULL
    AND quantity_sold IS NOT NULL AND sale_price IS NOT NULL AND total_sale IS NOT NULL
    AND payment_method IS NOT NULL AND sale_date IS NOT NULL),
t AS (SELECT store_id, CAST(sum(total_sale) AS BIGINT) AS total_sale, count(*) AS lines
      FROM sales WHERE store_id IS NOT NULL GROUP BY store_id)
SELECT CAST(row_number() OVER (ORDER BY total_sale DESC, store_id) AS INTEGER) AS rank, store_id, total_sale, lines
FROM t ORDER BY total_sale DESC, store_id LIMIT 10
