WITH protected AS (
  SELECT payload_run_id FROM intake WHERE succeeded
  QUALIFY started_at >= '2024-01-27'
    OR row_number() OVER (PARTITION BY source_id ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT run_id, source_id, octet_length(payload) AS size_bytes,
  count(protected.payload_run_id) AS needed_by, needed_by = 0 AS can_expire
FROM intake LEFT JOIN protected ON protected.payload_run_id = run_id
WHERE changed GROUP BY 1, 2, 3
