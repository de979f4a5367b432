-- Per employee: reviews, mean, least and greatest score, latest review date.
WITH r AS (
  SELECT employee_id,
         CASE WHEN regexp_full_match(evaluation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(evaluation_date AS DATE) END AS evaluation_date,
         CASE WHEN performance_score = -100 THEN 100 ELSE performance_score END AS performance_score
  FROM (SELECT DISTINCT * FROM reviews) d
  WHERE employee_id IS NOT NULL AND evaluation_date IS NOT NULL AND performance_score IS NOT NULL)
SELECT employee_id, count(*) AS reviews, avg(performance_score) AS avg_score,
       min(performance_score) AS min_score, max(performance_score) AS max_score,
       max(evaluation_date) AS last_review
FROM r GROUP BY employee_id
