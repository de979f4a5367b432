-- Net inserts and deletes between the employee master and its state after all changes.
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
  FROM ent GROUP BY ALL),
d AS (
  SELECT CASE WHEN greatest(net, 0) > base_copies THEN 'INSERT' ELSE 'DELETE' END AS action,
         CAST(abs(greatest(net, 0) - base_copies) AS BIGINT) AS k, employee_id, first_name, last_name, dob, email, phone, hire_date, department, salary
  FROM net WHERE greatest(net, 0) <> base_copies),
upd AS (SELECT employee_id FROM d WHERE employee_id IS NOT NULL GROUP BY employee_id
        HAVING count(DISTINCT action) = 2)
SELECT action, coalesce(employee_id IN (SELECT employee_id FROM upd), false) AS is_update, employee_id, first_name, last_name, dob, email, phone, hire_date, department, salary
FROM d, generate_series(1, d.k) AS g(i)
