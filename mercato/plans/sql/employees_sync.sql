-- Final employees after every captured change: live distinct raw rows (net count above 0), cleaned.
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
  SELECT employee_id, first_name, last_name, dob, email, phone, hire_date, department, salary, 1 AS w, true AS is_base, false AS is_delete FROM employees
  UNION ALL
  SELECT employee_id, first_name, last_name, dob, email, phone, hire_date, department, salary, CASE WHEN action = 'DELETE' THEN -1 ELSE 1 END, false, action = 'DELETE' FROM ch),
net AS (
  SELECT employee_id, first_name, last_name, dob, email, phone, hire_date, department, salary, sum(w) AS net, sum(CASE WHEN is_base THEN w ELSE 0 END) AS base_copies,
         bool_or(is_delete) AS deleted
  FROM ent GROUP BY ALL)
SELECT employee_id, first_name, last_name, dob, email, regexp_replace(regexp_replace(regexp_replace(phone, '^\s+|\s+$', '', 'g'), 'x[0-9]{1,5}$', ''), '^(001-|\+1-)', '') AS phone, nullif(regexp_extract(phone, 'x([0-9]{1,5})$', 1), '') AS phone_extension, hire_date, department
FROM net
WHERE net > 0 AND employee_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AND dob IS NOT NULL AND email IS NOT NULL AND phone IS NOT NULL AND hire_date IS NOT NULL AND department IS NOT NULL
