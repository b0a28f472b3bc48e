WITH spellings AS (
  SELECT process_id, ltrim(replace(regexp_replace(process_id, '[ .]', '', 'g'), '-', '/'), '0') AS plain
  FROM (SELECT process_id FROM raw_features UNION SELECT process_id FROM records)
), unknown AS (
  SELECT * FROM raw_features JOIN spellings USING (process_id) ANTI JOIN records USING (process_id)
), known AS (SELECT * FROM records JOIN spellings USING (process_id) WHERE plain <> '')
SELECT layer_no, unknown.fid, unknown.process_id, known.process_id AS registry_process_id, is_live
FROM unknown JOIN known USING (plain)
QUALIFY known.process_id = min(known.process_id) OVER (PARTITION BY plain)
