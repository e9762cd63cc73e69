SELECT order_id, hour(order_date)::INTEGER AS order_hour, (isodow(order_date) - 1)::INTEGER AS order_dow,
    CASE WHEN order_hour < 5 OR order_hour > 21 THEN 'Late_Night' WHEN order_hour < 12 THEN 'Morning'
        WHEN order_hour < 17 THEN 'Afternoon' WHEN order_hour < 22 THEN 'Evening' END AS time_of_day,
    (cart_value - order_value_inr) * (cart_value > order_value_inr)::INTEGER AS discount_amount,
    order_value_inr >= 500 AS ships_free,
    if(historical_orders > 0, sign(historical_rto_count)
        * ((2000 * abs(historical_rto_count) + historical_orders) // (2 * historical_orders)) / 1000, NULL) AS historical_rto_rate,
    historical_orders <= 1 AS is_first_order,
    CASE WHEN historical_orders <= 1 THEN 'New' WHEN historical_orders > 1 THEN 'Returning' END AS new_vs_returning_user,
    CASE WHEN order_value_inr < 150 THEN 150 WHEN order_value_inr > 150000 THEN 150000
        ELSE (order_value_inr + 4 + order_value_inr // 10 % 2) // 10 * 10 END AS order_value_inr,
    if(previous_cod_rtos IS NULL OR previous_cod_orders IS NULL OR historical_rto_count IS NULL, NULL,
        least(previous_cod_rtos, previous_cod_orders, historical_rto_count)) AS previous_cod_rtos
FROM placed_orders
