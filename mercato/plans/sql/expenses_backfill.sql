-- Final expenses: id, amount, date and comment present; amount capped at 5000; repeats kept.
SELECT expense_id, employee_id, category AS expense_type,
       CASE WHEN amount > 5000 THEN 5000 ELSE amount END AS amount,
       dates AS expense_date, comments AS expense_description
FROM expenses
WHERE expense_id IS NOT NULL AND amount IS NOT NULL AND dates IS NOT NULL AND comments IS NOT NULL
