-- Final revenue: amount text read as a number, NaN or above 10000 capped, unreadable as 0.
WITH t AS (
  SELECT *, regexp_replace(revenue_amount, '^\s+|\s+$', '', 'g') AS txt FROM revenue),
v AS (
  SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   OR txt = 'NaN' THEN TRY_CAST(txt AS DOUBLE) END AS num FROM t)
SELECT revenue_id, store_id,
       CASE WHEN num IS NULL THEN 0.0 WHEN isnan(num) OR num > 10000 THEN 10000.0 ELSE num END
         AS revenue_amount,
       revenue_date, region
FROM v
