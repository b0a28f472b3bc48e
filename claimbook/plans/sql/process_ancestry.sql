WITH RECURSIVE descent AS (
  SELECT process_id, CASE WHEN parent_process_id IS NULL THEN 'rooted' ELSE 'broken' END AS status,
    process_id AS root_process_id, 0 AS depth
  FROM records WHERE parent_process_id IS NULL OR parent_process_id NOT IN (SELECT process_id FROM records)
  UNION ALL
  SELECT records.process_id, status, root_process_id, depth + 1
  FROM records JOIN descent ON parent_process_id = descent.process_id
)
SELECT process_id, coalesce(status, 'cycle') AS status, root_process_id, depth
FROM records LEFT JOIN descent USING (process_id)
