-- Campaigns and visible budget per store and status for an unprivileged viewer (budget hidden).
SELECT store_id, status, count(*) AS campaigns, CAST(NULL AS BIGINT) AS total_budget
FROM campaigns
WHERE campaign_id IS NOT NULL AND campaign_name IS NOT NULL AND start_date IS NOT NULL
  AND end_date IS NOT NULL AND budget IS NOT NULL AND status IS NOT NULL AND store_id IS NOT NULL
GROUP BY ALL
