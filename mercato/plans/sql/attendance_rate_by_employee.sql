-- Records and share present per employee and month.
WITH a AS (SELECT DISTINCT * FROM attendance
           WHERE date_atten IS NOT NULL AND employee_id IS NOT NULL AND shift_time IS NOT NULL
             AND status IS NOT NULL)
SELECT employee_id, CAST(date_trunc('month', date_atten) AS DATE) AS month, count(*) AS records,
       count(*) FILTER (WHERE status = 'Present') AS present,
       CAST(count(*) FILTER (WHERE status = 'Present') AS DOUBLE) / count(*) AS present_rate
FROM a GROUP BY ALL
