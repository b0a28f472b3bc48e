SELECT event_id, process_id, event_type_id,
  (SELECT code_label FROM code_lists WHERE list_name = 'event' AND code_id = event_type_id) AS event_label,
  event_ts, remark, fid IS NOT NULL AS is_registered, coalesce(is_live, false) AS is_live,
  (SELECT code_label FROM code_lists WHERE list_name = 'phase' AND code_id = phase_id) AS phase_label
FROM single_events LEFT JOIN records USING (process_id)
