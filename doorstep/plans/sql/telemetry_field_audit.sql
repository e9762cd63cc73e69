SELECT event_name, known_type, (SELECT count(*) FROM checkout_events c WHERE c.event_name = e.event_name) AS delivered_rows,
    count(*) AS event_count, count(*) - count(order_session_id) AS no_session, count(*) - count(user_id) AS no_user,
    count(*) - count(risk_score) AS no_score, count(*) - count(risk_band) AS no_band,
    count(*) - count(experiment_variant) AS no_variant, count(*) FILTER (NOT readable) AS bad_payloads,
    count(*) FILTER (received_at > event_time + INTERVAL 1 HOUR) AS late_events,
    count(*) FILTER (received_at < event_time) AS early_events
FROM {typed_events} AS e GROUP BY event_name, known_type
