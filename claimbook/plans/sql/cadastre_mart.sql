SELECT process_id, is_live, year(filed_at)::INT AS filed_year,
  (SELECT code_label FROM code_lists WHERE list_name = 'phase' AND code_id = phase_id) AS phase_label,
  (SELECT code_label FROM code_lists
   WHERE list_name = 'regional_office' AND code_id = regional_office_id) AS regional_office_label,
  (SELECT code_label FROM code_lists
   WHERE list_name = 'filing_office' AND code_id = filing_office_id) AS filing_office_label,
  feature_count, area_ha,
  (SELECT count(*) FROM current_holders WHERE process_id = records.process_id) AS holder_count,
  (SELECT count(DISTINCT substance_id) FROM process_substances
   WHERE process_id = records.process_id) AS substance_count,
  (SELECT count(DISTINCT municipality_id) FROM process_municipalities
   WHERE process_id = records.process_id) AS municipality_count,
  (SELECT string_agg(state_code, '; ' ORDER BY state_code) FROM process_states
   WHERE process_id = records.process_id) AS state_codes
FROM records JOIN process_areas USING (process_id)
