SELECT population, count(order_id) AS orders, count(rto_status) AS labelled_orders,
    count(*) FILTER (rto_status) AS rto_count, avg(rto_status::INTEGER) AS rto_rate
FROM unnest(['overall', 'cod', 'prepaid', 'spike_cohort']) AS populations (population)
LEFT JOIN (
    SELECT 'overall' AS population, * FROM placed_orders
    UNION ALL SELECT 'cod', * FROM placed_orders WHERE payment_method = 'CoD'
    UNION ALL SELECT 'prepaid', * FROM placed_orders WHERE payment_method = 'Prepaid'
    UNION ALL SELECT 'spike_cohort', * FROM placed_orders
    WHERE payment_method = 'CoD' AND city_tier = 'Tier 3' AND item_category = 'Electronics' AND time_of_day = 'Late_Night'
) USING (population)
GROUP BY population
