-- Per batch and feed: distinct inserts, deletes and updates, and redelivered rows.
WITH d AS (SELECT batch_id, feed, action, is_update, row_json, count(*) AS copies
           FROM change_log GROUP BY ALL)
SELECT batch_id, feed, count(*) FILTER (WHERE action = 'INSERT') AS inserts,
       count(*) FILTER (WHERE action = 'DELETE') AS deletes,
       count(*) FILTER (WHERE action = 'INSERT' AND is_update) AS updates,
       CAST(sum(copies) AS BIGINT) AS delivered, CAST(sum(copies) - count(*) AS BIGINT) AS redelivered
FROM d GROUP BY batch_id, feed
