-- Per inventory device: status, events, errors and last event time.
WITH f AS (
  SELECT file_path, arrived_at, body,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS is_obj
  FROM device_event_files),
g AS (
  SELECT *,
         CASE WHEN is_obj THEN json_type(body, '$.event_id') END AS t_id,
         CASE WHEN is_obj THEN json_type(body, '$.event_timestamp') END AS t_ts,
         CASE WHEN is_obj THEN json_type(body, '$.device_id') END AS t_dev,
         CASE WHEN is_obj THEN json_type(body, '$.event_type') END AS t_typ,
         CASE WHEN is_obj THEN json_type(body, '$.event_details') END AS t_det
  FROM f),
p AS (
  SELECT *,
         CASE WHEN t_id IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(body, '$.event_id') AS BIGINT)
              WHEN t_id = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.event_id'), '[0-9]+')
                THEN TRY_CAST(json_extract_string(body, '$.event_id') AS BIGINT) END AS event_id,
         CASE WHEN t_ts = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.event_timestamp'),
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(replace(json_extract_string(body, '$.event_timestamp'), 'T', ' ') AS TIMESTAMP)
              END AS event_timestamp,
         CASE WHEN t_dev = 'VARCHAR' THEN json_extract_string(body, '$.device_id') END AS device_id,
         CASE WHEN t_typ = 'VARCHAR' THEN json_extract_string(body, '$.event_type') END AS event_type,
         CASE WHEN t_det = 'VARCHAR' THEN json_extract_string(body, '$.event_details') END AS event_details
  FROM g),
q AS (
  SELECT *,
         CASE WHEN NOT is_obj THEN 'malformed'
              WHEN t_id IS NOT NULL AND t_id <> 'NULL' AND event_id IS NULL THEN 'bad_event_id'
              WHEN t_ts IS NOT NULL AND t_ts <> 'NULL' AND event_timestamp IS NULL THEN 'bad_timestamp'
              WHEN coalesce(t_dev NOT IN ('VARCHAR', 'NULL'), false) OR coalesce(t_typ NOT IN ('VARCHAR', 'NULL'), false)
                OR coalesce(t_det NOT IN ('VARCHAR', 'NULL'), false) THEN 'bad_field' END AS reason
  FROM p),
ev AS (SELECT event_id, device_id, event_type, event_timestamp, event_details, arrived_at FROM q WHERE reason IS NULL)
SELECT d.device_id, d.device_status, count(e.device_id) AS events,
       count(*) FILTER (WHERE e.event_type = 'Error') AS errors, max(e.event_timestamp) AS last_event
FROM devices d LEFT JOIN ev e ON e.device_id = d.device_id
GROUP BY d.device_id, d.device_status
