SELECT run_id, source_id, sha256, previous_run_id, changed, payload_run_id FROM intake
