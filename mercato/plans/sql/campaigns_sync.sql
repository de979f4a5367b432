-- Final campaigns after every captured change: live distinct raw rows (net count above 0), cleaned.
WITH ch AS (
  SELECT DISTINCT batch_id, action,
         json_extract_string(row_json, '$.campaign_id') AS campaign_id,
         json_extract_string(row_json, '$.campaign_name') AS campaign_name,
         TRY_CAST(json_extract_string(row_json, '$.start_date') AS DATE) AS start_date,
         TRY_CAST(json_extract_string(row_json, '$.end_date') AS DATE) AS end_date,
         TRY_CAST(json_extract_string(row_json, '$.budget') AS BIGINT) AS budget,
         json_extract_string(row_json, '$.status') AS status,
         json_extract_string(row_json, '$.store_id') AS store_id
  FROM change_log WHERE feed = 'campaigns'),
ent AS (
  SELECT campaign_id, campaign_name, start_date, end_date, budget, status, store_id, 1 AS w, true AS is_base, false AS is_delete FROM campaigns
  UNION ALL
  SELECT campaign_id, campaign_name, start_date, end_date, budget, status, store_id, CASE WHEN action = 'DELETE' THEN -1 ELSE 1 END, false, action = 'DELETE' FROM ch),
net AS (
  SELECT campaign_id, campaign_name, start_date, end_date, budget, status, store_id, sum(w) AS net, sum(CASE WHEN is_base THEN w ELSE 0 END) AS base_copies,
         bool_or(is_delete) AS deleted
  FROM ent GROUP BY ALL)
SELECT campaign_id, campaign_name, start_date, end_date, budget, status, store_id
FROM net
WHERE net > 0 AND campaign_id IS NOT NULL AND campaign_name IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL AND budget IS NOT NULL AND status IS NOT NULL AND store_id IS NOT NULL
