-- Landed files with UTF-8 size and arrival time.
SELECT file_path, CAST(octet_length(encode(body)) AS BIGINT) AS bytes, arrived_at FROM device_event_files
