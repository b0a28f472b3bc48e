SELECT process_id, count(*) AS row_count,
  count(DISTINCT (active_flag, request_type_id, phase_id)) AS variant_count,
  max(fid) AS latest_fid,
  count(*) FILTER (active_flag = 'S') BETWEEN 1 AND count(*) - 1 AS flag_conflict,
  count(DISTINCT request_type_id IS NULL) FILTER (active_flag = 'S') = 2 AS lost_to_conflict
FROM process_registry WHERE process_id IS NOT NULL
GROUP BY process_id HAVING variant_count > 1
