SELECT
    coalesce(nullif(concat_ws('+',
        if(grouping(payment_method) = 0, 'payment_method', NULL), if(grouping(city_tier) = 0, 'city_tier', NULL),
        if(grouping(item_category) = 0, 'item_category', NULL), if(grouping(time_of_day) = 0, 'time_of_day', NULL)
    ), ''), 'all') AS grain,
    payment_method, city_tier, item_category, time_of_day,
    count(*) AS order_count, count(*) FILTER (rto_status) AS rto_count, rto_count / order_count AS rto_rate,
    rto_rate - 1.96 * sqrt(rto_rate * (1 - rto_rate) / order_count) AS rate_lower_bound,
    rto_rate / (SELECT nullif(avg(if(rto_status, 1, 0)), 0) FROM placed_orders) AS lift,
    100 * rto_count AS estimated_rto_loss_inr, order_count >= 1000 AS large_enough
FROM placed_orders
GROUP BY CUBE (payment_method, city_tier, item_category, time_of_day)
HAVING count(*) > 0
