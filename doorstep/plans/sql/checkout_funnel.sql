SELECT experiment_variant, risk_band, count(*) AS sessions,
    count(*) FILTER ('rto_risk_scored' IN seen) AS scored, count(*) FILTER ('intervention_assigned' IN seen) AS assigned,
    count(*) FILTER ('friction_ui_shown' IN seen) AS shown, count(*) FILTER ('friction_ui_interacted' IN seen) AS interacted,
    count(*) FILTER ('payment_method_selected' IN seen) AS selected, count(*) FILTER (s.completed) AS completed,
    count(*) FILTER (s.abandoned) AS abandoned, count(*) FILTER ('order_delivery_outcome' IN seen) AS resolved,
    avg(s.completed::INTEGER) AS conversion_rate
FROM {checkout_session_log} AS s
JOIN (SELECT order_session_id, list(event_name) AS seen FROM checkout_events GROUP BY 1) USING (order_session_id)
GROUP BY experiment_variant, risk_band
