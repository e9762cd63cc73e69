-- Shared step: the session log with each session's realised profit.
SELECT *, CASE
    WHEN NOT completed OR outcome = 'Cancelled' THEN 0
    WHEN outcome = 'Delivered' THEN 0.12e0 * order_value_inr + coalesce(fee_charged_inr, 0) - refunded_inr
    WHEN outcome = 'RTO' THEN 0.08e0 * order_value_inr + coalesce(fee_charged_inr, 0) - refunded_inr - 100
END AS net_profit_inr
FROM {checkout_session_log}
