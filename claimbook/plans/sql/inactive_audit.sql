WITH active AS (SELECT * FROM process_registry WHERE active_flag = 'S')
SELECT layer_no, fid, process_id, 'no_active_row' AS cause
FROM raw_features ANTI JOIN active USING (process_id)
UNION ALL
SELECT layer_no, raw_features.fid, process_id, 'no_request_type'
FROM raw_features JOIN active USING (process_id) WHERE request_type_id IS NULL
