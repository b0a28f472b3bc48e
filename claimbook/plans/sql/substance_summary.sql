WITH located AS (
  SELECT *, count(*) OVER (PARTITION BY state_code) AS state_processes
  FROM process_states JOIN live USING (process_id) JOIN process_areas USING (process_id)
)
SELECT state_code, substance_id,
  (SELECT code_label FROM code_lists
   WHERE list_name = 'substance' AND code_id = substance_id) AS substance_label,
  count(*) AS process_count, sum(area_ha) AS area_ha, count(*) / max(state_processes) AS state_share
FROM located JOIN (SELECT DISTINCT process_id, substance_id FROM process_substances) USING (process_id)
WHERE substance_id IS NOT NULL GROUP BY state_code, substance_id
