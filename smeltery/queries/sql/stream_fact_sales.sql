SELECT * FROM keyed_lines WHERE delivered_at IS NOT NULL
