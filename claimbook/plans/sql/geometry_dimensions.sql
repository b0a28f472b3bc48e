SELECT layer_no, fid, ndims FROM features
