-- Attendance per day over all dates.
SELECT date_atten, count(*) AS records,
       CAST(sum(CASE WHEN status = 'Present' THEN 1 ELSE 0 END) AS BIGINT) AS present,
       CAST(sum(CASE WHEN status = 'Absent' THEN 1 ELSE 0 END) AS BIGINT) AS absent,
       CAST(sum(CASE WHEN status = 'On Leave' THEN 1 ELSE 0 END) AS BIGINT) AS on_leave
FROM (SELECT DISTINCT * FROM attendance
      WHERE date_atten IS NOT NULL AND employee_id IS NOT NULL AND shift_time IS NOT NULL
        AND status IS NOT NULL) a
GROUP BY date_atten
