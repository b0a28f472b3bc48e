WITH calendar AS (
  SELECT unnest(generate_series(min(started_at::DATE), max(started_at::DATE), INTERVAL 1 DAY))::DATE AS day
  FROM snapshot_runs
), due AS (SELECT day FROM calendar WHERE dayname(day) IN ('Tuesday', 'Thursday', 'Saturday'))
SELECT source_id, count(*) AS run_count,
  count(*) FILTER (NOT succeeded) AS failed_runs,
  (SELECT count(*) FROM due WHERE day NOT IN
    (SELECT started_at::DATE FROM polls WHERE succeeded AND source_id = intake.source_id)) AS missed_days,
  max(started_at::DATE) FILTER (succeeded) AS last_checked,
  max(started_at::DATE) FILTER (succeeded AND changed) AS last_changed,
  ((SELECT max(day) FROM calendar) - last_changed)::INT AS days_unchanged,
  coalesce(sum(octet_length(payload)) FILTER (succeeded AND NOT changed), 0)::BIGINT AS bytes_saved
FROM intake GROUP BY source_id
