-- Final stores after every captured change: live distinct raw rows (net count above 0), cleaned.
WITH ch AS (
  SELECT DISTINCT batch_id, action,
         json_extract_string(row_json, '$.store_id') AS store_id,
         json_extract_string(row_json, '$.store_name') AS store_name,
         json_extract_string(row_json, '$.city') AS city,
         json_extract_string(row_json, '$.region') AS region,
         json_extract_string(row_json, '$.store_manager') AS store_manager,
         json_extract_string(row_json, '$.contact_info') AS contact_info
  FROM change_log WHERE feed = 'stores'),
ent AS (
  SELECT store_id, store_name, city, region, store_manager, contact_info, 1 AS w, true AS is_base, false AS is_delete FROM stores
  UNION ALL
  SELECT store_id, store_name, city, region, store_manager, contact_info, CASE WHEN action = 'DELETE' THEN -1 ELSE 1 END, false, action = 'DELETE' FROM ch),
net AS (
  SELECT store_id, store_name, city, region, store_manager, contact_info, sum(w) AS net, sum(CASE WHEN is_base THEN w ELSE 0 END) AS base_copies,
         bool_or(is_delete) AS deleted
  FROM ent GROUP BY ALL)
SELECT city, regexp_replace(regexp_replace(regexp_replace(contact_info, '^\s+|\s+$', '', 'g'), 'x[0-9]{1,5}$', ''), '^(001-|\+1-)', '') AS contact_info, nullif(regexp_extract(contact_info, 'x([0-9]{1,5})$', 1), '') AS extension, region, store_id, store_manager, store_name
FROM net
WHERE net > 0 AND store_id IS NOT NULL AND store_name IS NOT NULL AND city IS NOT NULL AND region IS NOT NULL AND store_manager IS NOT NULL AND contact_info IS NOT NULL
