WITH uses (table_name, column_name, value) AS (
  SELECT 'process_registry', unnest(['parent_process_id', 'phase_id', 'regional_office_id', 'filing_office_id']),
    unnest([parent_process_id, phase_id::TEXT, regional_office_id::TEXT, filing_office_id::TEXT])
  FROM process_registry
  UNION ALL SELECT 'process_events', unnest(['process_id', 'event_type_id']),
    unnest([process_id, event_type_id::TEXT]) FROM process_events
  UNION ALL SELECT 'process_holders', unnest(['process_id', 'person_id']),
    unnest([process_id, person_id::TEXT]) FROM process_holders
  UNION ALL SELECT 'process_substances', unnest(['process_id', 'substance_id', 'use_id']),
    unnest([process_id, substance_id::TEXT, use_id::TEXT]) FROM process_substances
  UNION ALL SELECT 'process_municipalities', unnest(['process_id', 'municipality_id']),
    unnest([process_id, municipality_id::TEXT]) FROM process_municipalities
  UNION ALL SELECT 'active_areas', 'process_id', process_id FROM active_areas
  UNION ALL SELECT 'available_areas', 'process_id', process_id FROM available_areas
  UNION ALL SELECT 'leased_areas', unnest(['process_id', 'lessor_process_id']),
    unnest([process_id, lessor_process_id]) FROM leased_areas
), targets (column_name, value) AS (
  SELECT unnest(['process_id', 'parent_process_id', 'lessor_process_id']), process_id FROM records
  UNION SELECT 'person_id', person_id::TEXT FROM holders
  UNION SELECT 'municipality_id', municipality_id::TEXT FROM municipalities
  UNION SELECT CASE list_name WHEN 'event' THEN 'event_type' WHEN 'substance_use' THEN 'use'
    ELSE list_name END || '_id', code_id::TEXT FROM code_lists
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(uses.value) AS null_rows,
  count(uses.value) FILTER (targets.value IS NULL) AS orphan_rows,
  count(DISTINCT uses.value) FILTER (targets.value IS NULL) AS orphan_values
FROM uses LEFT JOIN targets USING (column_name, value) GROUP BY ALL
