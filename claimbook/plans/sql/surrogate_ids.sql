SELECT (layer_no::BIGINT << 48) + row_number() OVER (PARTITION BY layer_no ORDER BY fid) AS object_id,
  layer_no, fid
FROM raw_features
