SELECT * FROM {checkout_session_log}
