SELECT layer_no AS first_layer_no, fid AS first_fid, process_id, area_ha, group_size,
  CASE WHEN process_id IS NULL THEN 0 ELSE group_size END AS n
FROM numbered_copies WHERE copy_no = 1 AND group_size > 1
