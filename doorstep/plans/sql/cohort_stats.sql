WITH cohorts AS (
    SELECT payment_method, city_tier, item_category, time_of_day, count(*) AS n, count(*) FILTER (rto_status) AS k,
        sum(order_value_inr) AS spent, nullif(count(order_value_inr), 0) AS priced
    FROM placed_orders GROUP BY ALL
)
SELECT payment_method, city_tier, item_category, time_of_day, n AS order_count, k AS rto_count,
    ((20000 * k + n) // (2 * n)) / 100 AS rto_rate_pct,
    round((100 * (k / n - 1.96 * sqrt(k / n * (1 - k / n) / n)))::DECIMAL(18, 9), 2)::DOUBLE AS rto_rate_lower_bound_95ci_pct,
    (sign(spent) * ((2 * abs(spent) + priced) // (2 * priced)))::BIGINT AS avg_order_value,
    100 * k AS estimated_rto_loss_inr
FROM cohorts
