-- Shared step: each order under each consistency rule, with whether it can be checked and whether it passes.
SELECT order_id, judged[1] AS rule_name, NOT list_contains(judged[2], true) AS checked, judged[3] AS passed
FROM (
    SELECT order_id, unnest([
        ('time_of_day', [time_of_day IS NULL, order_date IS NULL], time_of_day = CASE
            WHEN hour(order_date) BETWEEN 5 AND 11 THEN 'Morning'
            WHEN hour(order_date) BETWEEN 12 AND 16 THEN 'Afternoon'
            WHEN hour(order_date) BETWEEN 17 AND 21 THEN 'Evening' ELSE 'Late_Night' END),
        ('discount', [discount_amount IS NULL, cart_value IS NULL, order_value_inr IS NULL],
            discount_amount = greatest(cart_value::HUGEINT - order_value_inr, 0)),
        ('shipping', [shipping_fee IS NULL, order_value_inr IS NULL], shipping_fee = 0 OR order_value_inr < 500),
        ('order_value', [order_value_inr IS NULL], order_value_inr % 10 = 0 AND order_value_inr BETWEEN 150 AND 150000),
        ('first_order', [is_first_order IS NULL, historical_orders IS NULL], is_first_order = (historical_orders <= 1)),
        ('user_label', [new_vs_returning_user IS NULL, is_first_order IS NULL],
            new_vs_returning_user = if(is_first_order, 'New', 'Returning')),
        ('cod_returns', [previous_cod_rtos IS NULL, historical_rto_count IS NULL, previous_cod_orders IS NULL],
            previous_cod_rtos <= historical_rto_count AND previous_cod_rtos <= previous_cod_orders),
        ('history_rate', [historical_orders IS NULL, historical_rto_rate IS NULL, historical_rto_count IS NULL],
            historical_orders > 0 AND abs(historical_rto_rate - historical_rto_count / nullif(historical_orders, 0)) <= 0.001)
    ]) AS judged
    FROM placed_orders
)
