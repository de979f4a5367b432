-- Final attendance: distinct complete rows, values unchanged.
SELECT DISTINCT date_atten, employee_id, shift_time, status
FROM attendance
WHERE date_atten IS NOT NULL AND employee_id IS NOT NULL AND shift_time IS NOT NULL AND status IS NOT NULL
