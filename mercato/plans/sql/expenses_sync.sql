-- Final expenses after every captured change: per id, the greatest batch decides.
WITH ch AS (
  SELECT batch_id, action,
         json_extract_string(row_json, '$.expense_id') AS expense_id,
         json_extract_string(row_json, '$.employee_id') AS employee_id,
         json_extract_string(row_json, '$.category') AS category,
         TRY_CAST(json_extract_string(row_json, '$.amount') AS BIGINT) AS amount,
         TRY_CAST(json_extract_string(row_json, '$.dates') AS DATE) AS dates,
         json_extract_string(row_json, '$.comments') AS comments
  FROM change_log WHERE feed = 'expenses'),
touched AS (SELECT expense_id, max(batch_id) AS last_batch FROM ch WHERE expense_id IS NOT NULL GROUP BY expense_id),
cand AS (
  SELECT ch.*, row_number() OVER (PARTITION BY ch.expense_id ORDER BY dates DESC NULLS LAST,
           amount DESC NULLS LAST, employee_id DESC NULLS LAST, category DESC NULLS LAST,
           comments DESC NULLS LAST) AS rn
  FROM ch JOIN touched t ON ch.expense_id = t.expense_id AND ch.batch_id = t.last_batch
  WHERE ch.action <> 'DELETE' AND ch.amount IS NOT NULL)
SELECT * FROM (SELECT expense_id, employee_id, category AS expense_type,
         CASE WHEN amount > 5000 THEN 5000 ELSE amount END AS amount,
         dates AS expense_date, comments AS expense_description
  FROM expenses
  WHERE expense_id IS NOT NULL AND amount IS NOT NULL AND dates IS NOT NULL AND comments IS NOT NULL) b WHERE expense_id NOT IN (SELECT expense_id FROM touched)
UNION ALL
SELECT expense_id, employee_id, category, CASE WHEN amount > 5000 THEN 5000 ELSE amount END, dates, comments
FROM cand WHERE rn = 1
