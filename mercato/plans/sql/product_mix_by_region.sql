-- Lines, units and amount per store region and product over the sales-with-store view.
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
    AND payment_method IS NOT NULL AND sale_date IS NOT NULL)
SELECT m.region, s.product, count(*) AS lines, CAST(sum(s.quantity_sold) AS BIGINT) AS units,
       CAST(sum(s.total_sale) AS BIGINT) AS total_sale
FROM sales s LEFT JOIN stores_f m ON s.store_id = m.store_id
GROUP BY m.region, s.product
