SELECT grouping(regional_office_id, phase_id, filed_year)::INT AS rolled_up,
  regional_office_id, phase_id, filed_year,
  count(*) AS process_count, count(*) FILTER (feature_count > 0) AS mapped_count, sum(area_ha) AS area_ha
FROM (SELECT *, year(filed_at)::INT AS filed_year FROM records WHERE is_live)
JOIN process_areas USING (process_id)
GROUP BY CUBE (regional_office_id, phase_id, filed_year) HAVING count(*) > 0
