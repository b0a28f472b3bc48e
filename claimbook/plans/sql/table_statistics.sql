WITH cells (column_name, value, number, text) AS (
  SELECT 'layer_no', layer_no::TEXT, layer_no::DOUBLE, NULL FROM kept
  UNION ALL SELECT 'fid', fid::TEXT, fid, NULL FROM kept
  UNION ALL SELECT 'process_id', process_id, NULL, process_id FROM kept
  UNION ALL SELECT 'area_ha', (area_ha + 0.0)::TEXT, area_ha, NULL FROM kept
)
SELECT column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
  count(DISTINCT value) AS distinct_count, max(repeats) AS top_count,
  min(number) AS min_number, max(number) AS max_number, min(text) AS min_text, max(text) AS max_text
FROM (SELECT *, count(value) OVER (PARTITION BY column_name, value) AS repeats FROM cells)
GROUP BY column_name
