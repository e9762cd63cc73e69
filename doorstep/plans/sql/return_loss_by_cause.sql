WITH resolved AS (
    SELECT item_category, cause, outcome, s.order_value_inr, count(*) OVER (PARTITION BY item_category) AS resolved_orders
    FROM {checkout_session_log} s LEFT JOIN checkout_requests USING (order_session_id)
    LEFT JOIN return_reasons USING (rto_reason_code)
    WHERE completed AND outcome IN ('RTO', 'Delivered')
)
SELECT *, loss_inr / nullif(sum(loss_inr) OVER (), 0) AS loss_share
FROM (
    SELECT item_category, cause, count(*) AS rto_count, resolved_orders, count(*) / resolved_orders AS rto_rate,
        sum(100 + 0.04e0 * coalesce(order_value_inr, 0)) AS loss_inr
    FROM resolved WHERE outcome = 'RTO' GROUP BY item_category, cause, resolved_orders
)
