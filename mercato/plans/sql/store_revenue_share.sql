-- Each store's share of its region's revenue from the final revenue table.
WITH t AS (SELECT *, regexp_replace(revenue_amount, '^\s+|\s+$', '', 'g') AS txt FROM revenue),
v AS (SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                       OR txt = 'NaN' THEN TRY_CAST(txt AS DOUBLE) END AS num FROM t),
r AS (SELECT store_id, region,
             CASE WHEN num IS NULL THEN 0.0 WHEN isnan(num) OR num > 10000 THEN 10000.0 ELSE num END AS amount
      FROM v),
s AS (SELECT region, store_id, CAST(sum(amount) AS DOUBLE) AS total_revenue, count(*) AS records
      FROM r WHERE store_id IS NOT NULL GROUP BY ALL)
SELECT region, store_id, total_revenue, records,
       total_revenue / nullif(sum(total_revenue) OVER (PARTITION BY region), 0) AS share
FROM s
