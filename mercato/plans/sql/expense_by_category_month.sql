-- Final expense totals per type and month.
SELECT category AS expense_type, CAST(date_trunc('month', dates) AS DATE) AS month,
       CAST(sum(CASE WHEN amount > 5000 THEN 5000 ELSE amount END) AS BIGINT) AS total_amount,
       count(*) AS claims
FROM expenses
WHERE expense_id IS NOT NULL AND amount IS NOT NULL AND dates IS NOT NULL AND comments IS NOT NULL
GROUP BY ALL
