-- Lines, units and amount per store and day.
WITH sales AS (
  SELECT sales_id, store_id, product, quantity_sold,
         CAST(round(sale_price) AS BIGINT) AS sale_price, CAST(round(total_sale) AS BIGINT) AS total_sale,
         payment_method, sale_date
  FROM (SELECT DISTINCT * FROM store_sales) s
  WHERE sales_id IS NOT NULL AND store_id IS NOT NULL AND product IS NOT NULL
    AND quantity_sold IS NOT NULL AND sale_price IS NOT NULL AND total_sale IS NOT NULL
    AND payment_method IS NOT NULL AND sale_date IS NOT NULL)
SELECT store_id, sale_date, count(*) AS lines, CAST(sum(quantity_sold) AS BIGINT) AS units,
       CAST(sum(total_sale) AS BIGINT) AS total_sale
FROM sales GROUP BY ALL
