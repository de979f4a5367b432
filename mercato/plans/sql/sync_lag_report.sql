SELECT c.feed, c.batch_id, min(c.committed_at) AS committed_at, min(e.applied_at) AS applied_at,
       date_diff('microsecond', min(c.committed_at), min(e.applied_at)) / 1e6 AS lag_seconds
FROM (SELECT feed, batch_id, min(committed_at) AS committed_at FROM change_log GROUP BY ALL) c
LEFT JOIN sync_epochs e ON e.feed = c.feed AND e.batch_id = c.batch_id
GROUP BY c.feed, c.batch_id
