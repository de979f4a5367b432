-- Final reviews: distinct raw rows with id, date text and score; strict ISO dates; -100 repaired.
SELECT employee_id,
       CASE WHEN regexp_full_match(evaluation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(evaluation_date AS DATE) END AS evaluation_date,
       CASE WHEN performance_score = -100 THEN 100 ELSE performance_score END AS performance_score,
       coalesce(review_comments, 'No Comments') AS review_comments
FROM (SELECT DISTINCT * FROM reviews) r
WHERE employee_id IS NOT NULL AND evaluation_date IS NOT NULL AND performance_score IS NOT NULL
