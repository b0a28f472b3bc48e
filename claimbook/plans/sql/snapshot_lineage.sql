SELECT run_id, source_id,
  CASE WHEN NOT changed THEN previous_run_id END AS points_to_run_id,
  payload_run_id,
  row_number() OVER (PARTITION BY payload_run_id ORDER BY started_at, run_id) - 1 AS hops,
  sha256 AS restored_sha256
FROM intake WHERE succeeded
