WITH last_outcomes AS (
    SELECT * FROM {typed_events} WHERE event_name = 'order_delivery_outcome' AND order_session_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_session_id ORDER BY event_time DESC, event_id DESC) = 1
)
SELECT user_id, count(*) AS refusals, list(event_time ORDER BY event_time)[3] AS third_refusal_at,
    max(event_time) AS last_refusal_at, 'COD_Restriction' AS proposed_intervention
FROM last_outcomes JOIN return_reasons USING (rto_reason_code)
WHERE outcome = 'RTO' AND cause = 'refusal' AND user_id IS NOT NULL
GROUP BY user_id HAVING count(*) >= 3
