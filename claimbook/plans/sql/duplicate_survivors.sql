SELECT layer_no, fid, process_id, area_ha, sha256(st_aswkb(wkt::GEOMETRY)) AS shape_sha256,
  group_size - 1 AS copies_removed
FROM numbered_copies WHERE comparable AND copy_no = 1 AND group_size > 1
