-- Final attendance after every captured change: live distinct raw rows (net count above 0), cleaned.
WITH ch AS (
  SELECT DISTINCT batch_id, action,
         TRY_CAST(json_extract_string(row_json, '$.date_atten') AS DATE) AS date_atten,
         json_extract_string(row_json, '$.employee_id') AS employee_id,
         json_extract_string(row_json, '$.shift_time') AS shift_time,
         json_extract_string(row_json, '$.status') AS status
  FROM change_log WHERE feed = 'attendance'),
ent AS (
  SELECT date_atten, employee_id, shift_time, status, 1 AS w, true AS is_base, false AS is_delete FROM attendance
  UNION ALL
  SELECT date_atten, employee_id, shift_time, status, CASE WHEN action = 'DELETE' THEN -1 ELSE 1 END, false, action = 'DELETE' FROM ch),
net AS (
  SELECT date_atten, employee_id, shift_time, status, sum(w) AS net, sum(CASE WHEN is_base THEN w ELSE 0 END) AS base_copies,
         bool_or(is_delete) AS deleted
  FROM ent GROUP BY ALL)
SELECT date_atten, employee_id, shift_time, status
FROM net
WHERE net > 0 AND date_atten IS NOT NULL AND employee_id IS NOT NULL AND shift_time IS NOT NULL AND status IS NOT NULL
