SELECT app_version, supported, count(*) AS requests, count(*) FILTER (intervention_type <> 'No_Friction') AS friction_sessions,
    if(supported, 0, friction_sessions) AS violations
FROM {gated_requests} LEFT JOIN {checkout_session_log} USING (order_session_id)
GROUP BY app_version, supported
