-- Shared step: the high-risk orders with their expected profit if left alone.
SELECT order_id, user_id, 0.12e0 * order_value_inr - least(rto_prob, 0.98) * (100 + 0.04e0 * order_value_inr) AS profit
FROM {scored_orders} WHERE live_score > 45 AND order_date IS NOT NULL AND order_value_inr IS NOT NULL
