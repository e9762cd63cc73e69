WITH dated AS (
    SELECT city_tier, order_date::DATE AS order_day, rto_status FROM placed_orders WHERE order_date IS NOT NULL
), spine AS (
    SELECT city_tier,
        unnest((SELECT generate_series(min(order_day), max(order_day), INTERVAL 1 DAY) FROM dated))::DATE AS order_day
    FROM (SELECT DISTINCT city_tier FROM dated)
), daily AS (
    SELECT s.city_tier, s.order_day, count(d.order_day) AS daily_orders, count(*) FILTER (rto_status) AS daily_rtos
    FROM spine s LEFT JOIN dated d ON s.city_tier IS NOT DISTINCT FROM d.city_tier AND s.order_day = d.order_day
    GROUP BY ALL
), rolled AS (
    SELECT *, (sum(daily_orders) OVER week)::BIGINT AS rolling_7d_orders, (sum(daily_rtos) OVER week)::BIGINT AS rolling_7d_rtos
    FROM daily WINDOW week AS (PARTITION BY city_tier ORDER BY order_day RANGE INTERVAL 6 DAYS PRECEDING)
)
SELECT *, ((20000 * rolling_7d_rtos + rolling_7d_orders) // nullif(2 * rolling_7d_orders, 0)) / 100 AS rolling_7d_rto_rate_pct
FROM rolled
