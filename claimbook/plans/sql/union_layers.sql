SELECT layer_no, fid,
  (layer_no::BIGINT << 48) + row_number() OVER (PARTITION BY layer_no ORDER BY fid) AS object_id,
  process_id, area_ha, sha256(shape) AS shape_sha256
FROM raw_features
