-- Sales of each campaign's store while the campaign ran (literal range join).
WITH sales AS (
  SELECT sales_id, store_id, product, quantity_sold,
         CAST(round(sale_price) AS BIGINT) AS sale_price, CAST(round(total_sale) AS BIGINT) AS total_sale,
         payment_method, sale_date
  FROM (SELECT DISTINCT * FROM store_sales) s
  WHERE sales_id IS NOT NULL AND store_id IS NOT NULL AND product IS NOT NULL
    AND quantity_sold IS NOT NULL AND sale_price IS NOT NULL AND total_sale IS NOT NULL
    AND payment_method IS NOT NULL AND sale_date IS NOT NULL),
c AS (SELECT * FROM campaigns
      WHERE campaign_id IS NOT NULL AND campaign_name IS NOT NULL AND start_date IS NOT NULL
        AND end_date IS NOT NULL AND budget IS NOT NULL AND status IS NOT NULL AND store_id IS NOT NULL)
SELECT c.campaign_id, c.store_id, c.start_date, c.end_date, count(s.sales_id) AS lines,
       CAST(coalesce(sum(s.quantity_sold), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(s.total_sale), 0) AS BIGINT) AS total_sale
FROM c LEFT JOIN sales s ON s.store_id = c.store_id AND s.sale_date BETWEEN c.start_date AND c.end_date
GROUP BY c.campaign_id, c.store_id, c.start_date, c.end_date
