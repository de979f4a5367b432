-- Per store: days with overlapping campaigns, most at once, and overlapping pair-days (literal pair join).
WITH c AS (SELECT * FROM campaigns
           WHERE campaign_id IS NOT NULL AND campaign_name IS NOT NULL AND start_date IS NOT NULL
             AND end_date IS NOT NULL AND budget IS NOT NULL AND status IS NOT NULL AND store_id IS NOT NULL
             AND end_date >= start_date),
days AS (SELECT c.store_id, CAST(g.d AS DATE) AS day
         FROM c, generate_series(c.start_date, c.end_date, INTERVAL 1 DAY) AS g(d)),
per_day AS (SELECT store_id, day, count(*) AS n FROM days GROUP BY ALL),
pairs AS (SELECT a.store_id, count(*) AS pair_days
          FROM c a JOIN c b ON a.store_id = b.store_id AND a.campaign_id < b.campaign_id
           AND a.start_date <= b.end_date AND b.start_date <= a.end_date,
          generate_series(greatest(a.start_date, b.start_date), least(a.end_date, b.end_date), INTERVAL 1 DAY) AS g(d)
          GROUP BY a.store_id)
SELECT p.store_id, count(*) FILTER (WHERE p.n >= 2) AS overlap_days, max(p.n) AS max_concurrent,
       CAST(coalesce(max(q.pair_days), 0) AS BIGINT) AS pair_days
FROM per_day p LEFT JOIN pairs q ON p.store_id = q.store_id
GROUP BY p.store_id
