-- Employee records with the batches between which they were valid: the net count of each raw row after each batch.
WITH ch AS (
  SELECT DISTINCT batch_id, action,
         json_extract_string(row_json, '$.employee_id') AS employee_id,
         json_extract_string(row_json, '$.first_name') AS first_name,
         json_extract_string(row_json, '$.last_name') AS last_name,
         TRY_CAST(json_extract_string(row_json, '$.dob') AS DATE) AS dob,
         json_extract_string(row_json, '$.email') AS email,
         json_extract_string(row_json, '$.phone') AS phone,
         TRY_CAST(json_extract_string(row_json, '$.hire_date') AS DATE) AS hire_date,
         json_extract_string(row_json, '$.department') AS department,
         TRY_CAST(json_extract_string(row_json, '$.salary') AS BIGINT) AS salary
  FROM change_log WHERE feed = 'employees'),
ent AS (
  SELECT employee_id, first_name, last_name, dob, email, phone, hire_date, department, salary, 1 AS w, NULL AS batch_id FROM employees
  UNION ALL
  SELECT employee_id, first_name, last_name, dob, email, phone, hire_date, department, salary, CASE WHEN action = 'DELETE' THEN -1 ELSE 1 END, batch_id FROM ch),
points AS (SELECT -1 AS b UNION SELECT batch_id FROM ch),
keyed AS (SELECT *, CAST(row(employee_id, first_name, last_name, dob, email, phone, hire_date, department, salary) AS VARCHAR) AS k FROM ent),
state AS (
  SELECT r.k, p.b, coalesce(sum(e.w), 0) > 0 AS live
  FROM (SELECT DISTINCT k FROM keyed) r CROSS JOIN points p
  LEFT JOIN keyed e ON e.k = r.k AND coalesce(e.batch_id, -1) <= p.b
  GROUP BY r.k, p.b),
starts AS (
  SELECT s.b, (SELECT min(n.b) FROM state n WHERE n.k = s.k AND n.b > s.b AND NOT n.live) AS until, r.*
  FROM (SELECT *, lag(live) OVER (PARTITION BY k ORDER BY b) AS was FROM state) s
  JOIN (SELECT DISTINCT k, employee_id, first_name, last_name, dob, email, phone, hire_date, department, salary FROM keyed) r USING (k)
  WHERE s.live AND NOT coalesce(s.was, false))
SELECT employee_id, first_name, last_name, dob, email, regexp_replace(regexp_replace(regexp_replace(phone, '^\s+|\s+$', '', 'g'), 'x[0-9]{1,5}$', ''), '^(001-|\+1-)', '') AS phone, nullif(regexp_extract(phone, 'x([0-9]{1,5})$', 1), '') AS phone_extension, hire_date, department,
       nullif(b, -1) AS from_batch, until AS to_batch
FROM starts
WHERE employee_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AND dob IS NOT NULL AND email IS NOT NULL AND phone IS NOT NULL AND hire_date IS NOT NULL AND department IS NOT NULL
