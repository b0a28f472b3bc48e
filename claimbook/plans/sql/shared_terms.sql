WITH raw_features AS (
  SELECT 0 AS layer_no, fid, process_id, area_ha, shape FROM active_areas
  UNION ALL SELECT 1, fid, process_id, area_ha, shape FROM available_areas
  UNION ALL SELECT 2, fid, process_id, area_ha, shape FROM leased_areas
),
-- Two shapes are the same if their text is, once zeros have lost their sign.
features AS (
  SELECT *,
    nullif(regexp_extract(
      regexp_replace(try(st_astext(st_geomfromwkb(shape))), '-0([ ,)])', '0\1', 'g'),
      '^(MULTI)?POLYGON.*'), '') AS wkt,
    2 + length(regexp_extract(wkt, '^\w+ (ZM|Z|M) ', 1))::INT AS ndims
  FROM raw_features
),
live AS (
  SELECT process_id FROM process_registry
  WHERE active_flag = 'S' AND process_id IS NOT NULL
  GROUP BY process_id HAVING count(request_type_id) = count(*)
),
records AS (
  SELECT *, process_id IN (FROM live) AS is_live FROM process_registry
  WHERE process_id IS NOT NULL
  QUALIFY fid = max(fid) OVER (PARTITION BY process_id)
),
numbered_copies AS (
  SELECT *,
    process_id IS NOT NULL AND area_ha IS NOT NULL AND wkt IS NOT NULL AS comparable,
    row_number() OVER (PARTITION BY process_id, area_ha, wkt ORDER BY layer_no, fid) AS copy_no,
    count(*) OVER (PARTITION BY process_id, area_ha, wkt) AS group_size
  FROM features
),
kept AS (
  SELECT * FROM numbered_copies
  WHERE (process_id IS NULL OR process_id IN (FROM live)) AND (copy_no = 1 OR NOT comparable)
),
process_areas AS (
  SELECT process_id, count(kept.fid) AS feature_count, coalesce(sum(area_ha), 0) AS area_ha
  FROM records LEFT JOIN kept USING (process_id) GROUP BY process_id
),
process_states AS (
  SELECT DISTINCT process_id, state_code
  FROM process_municipalities JOIN municipalities USING (municipality_id)
  WHERE state_code IS NOT NULL
),
current_holders AS (
  SELECT DISTINCT process_id, person_id FROM process_holders
  WHERE link_kind = 'holder' AND end_date IS NULL AND process_id IS NOT NULL AND person_id IS NOT NULL
),
single_events AS (SELECT DISTINCT * FROM process_events),
polls AS (
  SELECT *,
    CASE WHEN http_status < 300 THEN sha256(payload) END AS sha256,
    sha256 IS NOT NULL AND NOT interrupted AS succeeded
  FROM snapshot_runs
),
compared_polls AS (
  SELECT *,
    last_value(CASE WHEN succeeded THEN run_id END IGNORE NULLS) OVER earlier AS previous_run_id,
    last_value(CASE WHEN succeeded THEN sha256 END IGNORE NULLS) OVER earlier AS previous_sha256,
    sha256 <> coalesce(previous_sha256, '') AS changed
  FROM polls
  WINDOW earlier AS (PARTITION BY source_id ORDER BY started_at, run_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
intake AS (
  SELECT *,
    CASE WHEN changed THEN run_id WHEN NOT changed THEN
      last_value(CASE WHEN succeeded AND changed THEN run_id END IGNORE NULLS)
        OVER (PARTITION BY source_id ORDER BY started_at, run_id)
    END AS payload_run_id
  FROM compared_polls
)
