-- Every employee phone and store contact number split into number and extension.
SELECT 'employees' AS source, employee_id AS id, phone AS raw,
       regexp_replace(regexp_replace(regexp_replace(phone, '^\s+|\s+$', '', 'g'),
                                     'x[0-9]{1,5}$', ''), '^(001-|\+1-)', '') AS phone,
       nullif(regexp_extract(phone, 'x([0-9]{1,5})$', 1), '') AS extension
FROM employees WHERE phone IS NOT NULL
UNION ALL
SELECT 'stores', store_id, contact_info,
       regexp_replace(regexp_replace(regexp_replace(contact_info, '^\s+|\s+$', '', 'g'),
                                     'x[0-9]{1,5}$', ''), '^(001-|\+1-)', ''),
       nullif(regexp_extract(contact_info, 'x([0-9]{1,5})$', 1), '')
FROM stores WHERE contact_info IS NOT NULL
