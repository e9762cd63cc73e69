WITH scored AS (
    SELECT DISTINCT order_session_id, true AS found FROM checkout_events WHERE event_name = 'rto_risk_scored' AND risk_score IS NOT NULL
), daily AS (
    SELECT requested_at::DATE AS request_day, count(*) AS requests, count(*) - count(found) AS unscored_requests,
        count(*) FILTER (found IS NULL AND intervention_type <> 'No_Friction') AS violations,
        count(*) FILTER (found IS NULL AND completed) AS unscored_completed
    FROM checkout_requests LEFT JOIN scored USING (order_session_id) LEFT JOIN {checkout_session_log} USING (order_session_id)
    GROUP BY request_day
)
SELECT request_day, requests, unscored_requests, unscored_requests / requests AS unscored_share,
    unscored_requests - violations AS failed_open, violations, unscored_completed
FROM daily
