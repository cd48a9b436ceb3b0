SELECT * EXCLUDE (delivered_at) FROM keyed_lines WHERE delivered_at IS NULL
