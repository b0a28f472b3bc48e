SELECT layer_no, fid, process_id, area_ha, sha256(shape) AS shape_sha256 FROM raw_features
