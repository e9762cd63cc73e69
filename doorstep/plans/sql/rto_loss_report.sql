WITH grains AS (
    SELECT 'Overall' AS grain, NULL::VARCHAR AS grain_value, count(*) AS n, sum(if(rto_status, 1, 0))::BIGINT AS k
    FROM placed_orders
    UNION ALL
    SELECT 'By Payment Method', payment_method, count(*), count(*) FILTER (rto_status) FROM placed_orders GROUP BY 2
    UNION ALL
    SELECT 'By City Tier', city_tier, count(*), count(*) FILTER (rto_status) FROM placed_orders GROUP BY 2
)
SELECT grain, grain_value, n AS total_orders, k AS total_rtos, ((20000 * k + n) // (2 * n)) / 100 AS rto_rate_pct,
    100 * k AS total_rto_loss_inr, ((200 * total_rto_loss_inr + n) // (2 * n)) / 100 AS rto_loss_per_order_inr
FROM grains
