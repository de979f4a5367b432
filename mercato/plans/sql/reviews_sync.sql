-- Final reviews after every captured change: live distinct raw rows (net count above 0), cleaned.
WITH ch AS (
  SELECT DISTINCT batch_id, action,
         json_extract_string(row_json, '$.employee_id') AS employee_id,
         json_extract_string(row_json, '$.evaluation_date') AS evaluation_date,
         TRY_CAST(json_extract_string(row_json, '$.performance_score') AS BIGINT) AS performance_score,
         json_extract_string(row_json, '$.review_comments') AS review_comments
  FROM change_log WHERE feed = 'reviews'),
ent AS (
  SELECT employee_id, evaluation_date, performance_score, review_comments, 1 AS w, true AS is_base, false AS is_delete FROM reviews
  UNION ALL
  SELECT employee_id, evaluation_date, performance_score, review_comments, CASE WHEN action = 'DELETE' THEN -1 ELSE 1 END, false, action = 'DELETE' FROM ch),
net AS (
  SELECT employee_id, evaluation_date, performance_score, review_comments, sum(w) AS net, sum(CASE WHEN is_base THEN w ELSE 0 END) AS base_copies,
         bool_or(is_delete) AS deleted
  FROM ent GROUP BY ALL)
SELECT employee_id, CASE WHEN regexp_full_match(evaluation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(evaluation_date AS DATE) END AS evaluation_date, CASE WHEN performance_score = -100 THEN 100 ELSE performance_score END AS performance_score, coalesce(review_comments, 'No Comments') AS review_comments
FROM net
WHERE net > 0 AND CASE WHEN base_copies > 0 AND NOT deleted
       THEN employee_id IS NOT NULL AND evaluation_date IS NOT NULL AND performance_score IS NOT NULL
       ELSE employee_id IS NOT NULL AND (CASE WHEN regexp_full_match(evaluation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(evaluation_date AS DATE) END) IS NOT NULL AND performance_score IS NOT NULL
            AND review_comments IS NOT NULL END
