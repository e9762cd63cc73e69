WITH resolved AS (
    SELECT *, if(customer_lifetime_value >= quantile_cont(customer_lifetime_value, 0.75) OVER (), 'top_quartile', 'rest') AS ltv_group
    FROM {scored_orders} WHERE rto_status IS NOT NULL
), members AS (
    SELECT rto_status, live_score,
        unnest(['city_tier', 'new_vs_returning_user', 'device_os', 'model_version', 'ltv_group']) AS dimension,
        unnest([city_tier, new_vs_returning_user, device_os, model_version, ltv_group]) AS dimension_value
    FROM resolved
)
SELECT dimension, dimension_value, count(*) AS orders, count(*) FILTER (NOT rto_status) AS good_orders,
    count(*) FILTER (NOT rto_status AND live_score > 45) AS false_positives,
    false_positives / nullif(good_orders, 0) AS false_positive_rate,
    false_positive_rate / (SELECT nullif(avg((live_score > 45)::INTEGER), 0) FROM resolved WHERE NOT rto_status) AS rate_ratio
FROM members GROUP BY dimension, dimension_value
