SELECT * EXCLUDE (watch_endpoint) FROM {{complete_entries}} WHERE watch_endpoint = 'manual_entry'
