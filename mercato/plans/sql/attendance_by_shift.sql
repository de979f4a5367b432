-- Final attendance records and distinct employees per month, shift and status.
SELECT CAST(date_trunc('month', date_atten) AS DATE) AS month, shift_time, status, count(*) AS records,
       count(DISTINCT employee_id) AS employees
FROM (SELECT DISTINCT * FROM attendance
      WHERE date_atten IS NOT NULL AND employee_id IS NOT NULL AND shift_time IS NOT NULL
        AND status IS NOT NULL) a
GROUP BY ALL
