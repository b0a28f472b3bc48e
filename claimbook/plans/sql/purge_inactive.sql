SELECT layer_no, fid, process_id, area_ha FROM raw_features
WHERE process_id IS NULL OR process_id IN (FROM live)
