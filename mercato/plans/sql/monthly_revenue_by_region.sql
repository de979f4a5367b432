-- Revenue per region and month.
WITH rev_t AS (SELECT *, regexp_replace(revenue_amount, '^\s+|\s+$', '', 'g') AS txt FROM revenue),
rev_v AS (
  SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   OR txt = 'NaN' THEN TRY_CAST(txt AS DOUBLE) END AS num FROM rev_t),
rev AS (
  SELECT revenue_id, store_id,
         CASE WHEN num IS NULL THEN 0.0 WHEN isnan(num) OR num > 10000 THEN 10000.0 ELSE num END
           AS revenue_amount,
         revenue_date, region
  FROM rev_v)
SELECT region, CAST(date_trunc('month', revenue_date) AS DATE) AS month,
       CAST(sum(revenue_amount) AS DOUBLE) AS total_revenue, count(*) AS records
FROM rev GROUP BY ALL
