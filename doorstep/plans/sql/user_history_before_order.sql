WITH counted AS (
    SELECT order_id,
        count(*) FILTER (placed) OVER earlier AS prior_orders,
        count(*) FILTER (placed AND rto_status) OVER earlier AS prior_rtos,
        coalesce(sum(order_value_inr) FILTER (placed) OVER earlier, 0)::BIGINT AS prior_value_inr,
        count(*) FILTER (placed AND payment_method = 'CoD') OVER earlier AS prior_cod_orders,
        count(*) FILTER (placed AND payment_method = 'CoD' AND rto_status) OVER earlier AS prior_cod_rtos
    FROM (SELECT *, user_id IS NOT NULL AND order_date IS NOT NULL AS placed FROM placed_orders)
    WINDOW earlier AS (PARTITION BY user_id, placed ORDER BY order_date, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT order_id, prior_orders, prior_rtos, prior_rtos / greatest(prior_orders, 1) AS prior_rto_rate, prior_value_inr,
    prior_cod_orders, prior_cod_rtos, if(prior_orders = 0, 'New', 'Returning') AS user_stage
FROM counted
