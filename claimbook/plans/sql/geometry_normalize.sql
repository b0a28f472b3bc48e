SELECT layer_no, fid,
  CASE WHEN shape IS NULL THEN 'missing' WHEN wkt IS NULL THEN 'unreadable' ELSE 'ok' END AS status,
  lower(hex(st_aswkb(wkt::GEOMETRY))) AS shape_hex
FROM features
