SELECT order_session_id, r.user_id, city_tier, item_category, order_value_inr, p.user_id IS NOT NULL AS has_profile,
    user_tenure_days, historical_orders, customer_lifetime_value, previous_cod_rtos,
    historical_rto_count / nullif(historical_orders, 0) AS historical_rto_rate,
    CASE WHEN historical_orders <= 1 THEN 'New' WHEN historical_orders > 1 THEN 'Returning' END AS new_vs_returning_user,
    hour(requested_at)::INTEGER AS order_hour, (isodow(requested_at) - 1)::INTEGER AS order_dow,
    CASE WHEN order_hour BETWEEN 5 AND 11 THEN 'Morning' WHEN order_hour BETWEEN 12 AND 16 THEN 'Afternoon'
        WHEN order_hour BETWEEN 17 AND 21 THEN 'Evening' ELSE 'Late_Night' END AS time_of_day
FROM checkout_requests r LEFT JOIN shopper_profiles p ON r.user_id = p.user_id
