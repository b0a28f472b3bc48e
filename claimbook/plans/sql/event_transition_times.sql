WITH steps AS (
  SELECT lag(event_type_id) OVER history AS from_type_id, event_type_id AS to_type_id,
    (epoch_us(event_ts) - epoch_us(lag(event_ts) OVER history)) / 86400e6 AS days
  FROM single_events
  WHERE process_id IS NOT NULL AND event_type_id IS NOT NULL AND event_ts IS NOT NULL
  WINDOW history AS (PARTITION BY process_id ORDER BY event_ts, event_id)
)
SELECT from_type_id, to_type_id, count(*) AS transition_count,
  avg(days) AS mean_days, median(days) AS median_days, max(days) AS max_days
FROM steps WHERE from_type_id IS NOT NULL GROUP BY ALL
