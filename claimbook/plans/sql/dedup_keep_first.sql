SELECT layer_no, fid, process_id, area_ha FROM numbered_copies WHERE copy_no = 1 OR NOT comparable
