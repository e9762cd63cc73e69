WITH readout AS {readout_sessions}, units AS (
    SELECT 'abandonment' AS guardrail, arm, abandoned AS hit FROM readout
    UNION ALL
    SELECT 'uninstall', arm, count(signal_id) > 0
    FROM readout r LEFT JOIN (SELECT * FROM app_signals WHERE signal_type = 'uninstall') s
        ON s.user_id = r.user_id AND signal_time BETWEEN started_at AND started_at + INTERVAL 168 HOURS
    GROUP BY r.user_id, arm
)
SELECT * FROM {compared_guardrails} WHERE guardrail <> 'fee_contact'
