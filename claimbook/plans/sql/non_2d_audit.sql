SELECT layer_no, fid, process_id, ndims FROM features WHERE ndims > 2
