SELECT fid, process_id, request_type_id FROM process_registry WHERE active_flag = 'S'
