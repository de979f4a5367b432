-- Raw claims above the 5000 cap per employee.
SELECT employee_id, count(*) AS capped_claims, CAST(sum(amount - 5000) AS BIGINT) AS excess,
       max(amount) AS largest
FROM expenses WHERE amount > 5000 GROUP BY employee_id
