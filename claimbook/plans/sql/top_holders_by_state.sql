WITH totals AS (
  SELECT state_code, person_id, count(*) AS process_count, round(sum(area_ha), 2) AS area_ha
  FROM live JOIN process_states USING (process_id) JOIN current_holders USING (process_id)
  JOIN process_areas USING (process_id) GROUP BY ALL
)
SELECT state_code,
  row_number() OVER (PARTITION BY state_code ORDER BY area_ha DESC, person_id)::INT AS holder_rank,
  person_id, holder_name, process_count, area_ha
FROM totals LEFT JOIN holders USING (person_id) QUALIFY holder_rank <= 10
