SELECT order_id, logit, least(greatest(1 / (1 + exp(-logit)), 0.01), 0.92) AS rto_prob
FROM (
    SELECT order_id,
        -2.6e0 + if(payment_method = 'CoD', 0.55, -0.35)
            + CASE city_tier WHEN 'Tier 1' THEN -0.25 WHEN 'Tier 2' THEN 0.05 WHEN 'Tier 3' THEN 0.45 ELSE 0 END
            + CASE item_category WHEN 'Electronics' THEN 0.30 WHEN 'Mobiles' THEN 0.20 WHEN 'Fashion' THEN 0.10 ELSE 0 END
            + if(time_of_day = 'Late_Night', 0.35, 0) + if(is_first_order, 0.30, -0.10)
            + coalesce(2.2 * (historical_rto_rate - avg(historical_rto_rate) OVER ()), 0)
            + coalesce(0.15 * (delivery_attempts - 1e0), 0) + if(seller_type = 'Local_SmallSeller', 0.20, 0)
            + least(greatest(coalesce((delivery_distance_km - 10) / 40, 0), -0.2), 0.4)
            + least(greatest(coalesce((order_value_inr - 3000e0) / 15000, 0), -0.15), 0.5)
            + least(greatest(coalesce(historical_orders / -25, 0), -0.5), 0)
            + if(payment_method = 'CoD' AND city_tier = 'Tier 3' AND item_category = 'Electronics'
                AND time_of_day = 'Late_Night', 1.55, 0)
            + if(payment_method = 'CoD' AND is_first_order AND order_value_inr > 5000, 0.65, 0) AS logit
    FROM placed_orders
)
