-- Final employees: complete rows (salary aside); phone split; salary dropped.
SELECT employee_id, first_name, last_name, dob, email,
       regexp_replace(regexp_replace(regexp_replace(phone, '^\s+|\s+$', '', 'g'),
                                     'x[0-9]{1,5}$', ''), '^(001-|\+1-)', '') AS phone,
       nullif(regexp_extract(phone, 'x([0-9]{1,5})$', 1), '') AS phone_extension,
       hire_date, department
FROM employees
WHERE employee_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
  AND dob IS NOT NULL AND email IS NOT NULL AND phone IS NOT NULL AND hire_date IS NOT NULL
  AND department IS NOT NULL
