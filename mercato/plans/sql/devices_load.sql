-- Final device inventory: the raw inventory unchanged.
SELECT device_id, department, device_type, operating_system, device_status, purchase_date,
       last_service_date, location
FROM devices
