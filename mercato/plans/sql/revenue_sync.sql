-- Final revenue after every captured change: per id, the greatest batch decides.
WITH raw_ch AS (
  SELECT batch_id, action,
         json_extract_string(row_json, '$.revenue_id') AS revenue_id,
         json_extract_string(row_json, '$.store_id') AS store_id,
         json_extract_string(row_json, '$.revenue_amount') AS revenue_amount,
         TRY_CAST(json_extract_string(row_json, '$.revenue_date') AS DATE) AS revenue_date,
         json_extract_string(row_json, '$.region') AS region
  FROM change_log WHERE feed = 'revenue'),
ch AS (SELECT *, CASE WHEN num IS NULL THEN 0.0 WHEN isnan(num) OR num > 10000 THEN 10000.0 ELSE num END AS amount
       FROM (SELECT *, CASE WHEN regexp_full_match(regexp_replace(revenue_amount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     OR regexp_replace(revenue_amount, '^\s+|\s+$', '', 'g') = 'NaN'
                   THEN TRY_CAST(regexp_replace(revenue_amount, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS num FROM raw_ch) x),
base AS (SELECT revenue_id, store_id, CASE WHEN num IS NULL THEN 0.0 WHEN isnan(num) OR num > 10000 THEN 10000.0 ELSE num END AS revenue_amount, revenue_date, region
         FROM (SELECT *, CASE WHEN regexp_full_match(regexp_replace(revenue_amount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     OR regexp_replace(revenue_amount, '^\s+|\s+$', '', 'g') = 'NaN'
                   THEN TRY_CAST(regexp_replace(revenue_amount, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS num FROM revenue) y),
touched AS (SELECT revenue_id, max(batch_id) AS last_batch FROM ch WHERE revenue_id IS NOT NULL GROUP BY revenue_id),
cand AS (
  SELECT ch.*, row_number() OVER (PARTITION BY ch.revenue_id ORDER BY revenue_date DESC NULLS LAST,
           amount DESC NULLS LAST, store_id DESC NULLS LAST, region DESC NULLS LAST) AS rn
  FROM ch JOIN touched t ON ch.revenue_id = t.revenue_id AND ch.batch_id = t.last_batch
  WHERE ch.action <> 'DELETE')
SELECT * FROM base WHERE revenue_id NOT IN (SELECT revenue_id FROM touched)
UNION ALL
SELECT revenue_id, store_id, amount, revenue_date, region FROM cand WHERE rn = 1
