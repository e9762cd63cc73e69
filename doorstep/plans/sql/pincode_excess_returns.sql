SELECT pincode, count(*) AS labelled_orders, count(*) FILTER (rto_status) AS rto_count, sum(e) AS expected_rtos,
    rto_count / nullif(expected_rtos, 0) AS rto_ratio,
    (rto_count - expected_rtos) / nullif(sqrt(sum(e * (1 - e))), 0) AS z_score
FROM (
    SELECT *, avg(rto_status::INTEGER) OVER (PARTITION BY payment_method, city_tier, item_category) AS e
    FROM placed_orders WHERE rto_status IS NOT NULL
)
WHERE pincode IS NOT NULL
GROUP BY pincode
