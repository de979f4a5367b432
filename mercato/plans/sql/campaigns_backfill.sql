-- Final campaigns: complete rows, values unchanged.
SELECT campaign_id, campaign_name, start_date, end_date, budget, status, store_id
FROM campaigns
WHERE campaign_id IS NOT NULL AND campaign_name IS NOT NULL AND start_date IS NOT NULL
  AND end_date IS NOT NULL AND budget IS NOT NULL AND status IS NOT NULL AND store_id IS NOT NULL
