-- Rows of the final employee table.
SELECT count(*) AS employees FROM employees
WHERE employee_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
  AND dob IS NOT NULL AND email IS NOT NULL AND phone IS NOT NULL AND hire_date IS NOT NULL
  AND department IS NOT NULL
