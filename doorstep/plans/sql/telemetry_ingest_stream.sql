SELECT * EXCLUDE (readable, known_type) FROM {typed_events}
WHERE known_type AND readable AND order_session_id IS NOT NULL AND user_id IS NOT NULL
