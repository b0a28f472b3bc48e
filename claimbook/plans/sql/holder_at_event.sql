SELECT event_id, e.process_id, count(DISTINCT person_id) AS holder_count,
  first(person_id ORDER BY start_date DESC NULLS LAST, person_id) AS person_id
FROM single_events e LEFT JOIN (
  SELECT * FROM process_holders WHERE link_kind = 'holder' AND person_id IS NOT NULL
) h ON h.process_id = e.process_id
  AND coalesce(start_date, '-infinity') <= event_ts::DATE AND event_ts::DATE < coalesce(end_date, 'infinity')
GROUP BY event_id, e.process_id
