-- Greatest version of each expense id, NULL lowest, amount capped.
WITH k AS (SELECT * FROM expenses WHERE expense_id IS NOT NULL AND amount IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY expense_id ORDER BY dates DESC NULLS LAST,
        amount DESC NULLS LAST, employee_id DESC NULLS LAST, category DESC NULLS LAST,
        comments DESC NULLS LAST) AS rn FROM k)
SELECT expense_id, employee_id, category AS expense_type,
       CASE WHEN amount > 5000 THEN 5000 ELSE amount END AS amount,
       dates AS expense_date, comments AS expense_description
FROM r WHERE rn = 1
