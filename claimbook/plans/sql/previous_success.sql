SELECT run_id, source_id, succeeded, previous_run_id, previous_sha256 FROM intake
