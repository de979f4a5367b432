-- Lines, units and amount per store over every landed sales line.
SELECT store_id, count(*) AS lines, CAST(sum(quantity_sold) AS BIGINT) AS units,
       CAST(sum(total_sale) AS DOUBLE) AS amount
FROM store_sales GROUP BY store_id
