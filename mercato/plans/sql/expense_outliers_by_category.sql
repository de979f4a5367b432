WITH limits AS (
  SELECT category, quantile_cont(amount, 0.5) AS typical_amount,
         quantile_cont(amount, 0.75) + 3 * (quantile_cont(amount, 0.75) - quantile_cont(amount, 0.25)) AS upper_limit
  FROM expenses WHERE amount IS NOT NULL GROUP BY category)
SELECT e.*, typical_amount, upper_limit
FROM expenses e JOIN limits l ON e.category IS NOT DISTINCT FROM l.category
WHERE amount > upper_limit
