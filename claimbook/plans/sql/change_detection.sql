SELECT run_id, source_id, sha256, changed FROM intake WHERE sha256 IS NOT NULL
