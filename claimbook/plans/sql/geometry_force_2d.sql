SELECT layer_no, fid, ndims,
  lower(hex(st_aswkb(regexp_replace(
    regexp_replace(wkt, ' (ZM|Z|M) ', ' '),
    '([(,] ?[^ ,()]+ [^ ,()]+)( [^ ,()]+)+', '\1', 'g')::GEOMETRY))) AS shape_hex
FROM features
