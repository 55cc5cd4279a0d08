SELECT * EXCLUDE (watch_endpoint) FROM {{complete_entries}} SEMI JOIN {{entry_picks}} USING (response_id)
