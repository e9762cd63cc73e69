WITH daily AS (
    SELECT city_tier, order_date::DATE AS order_day, count(*) AS n, count(*) FILTER (rto_status) AS k
    FROM placed_orders GROUP BY ALL
), rolled AS (
    SELECT *, (sum(n) OVER week)::BIGINT AS n7, (sum(k) OVER week)::BIGINT AS k7
    FROM daily WINDOW week AS (PARTITION BY city_tier ORDER BY order_day NULLS LAST ROWS 6 PRECEDING)
), moved AS (
    SELECT *,
        10000 * k7 - n7 * lag((20000 * k7 + n7) // (2 * n7)) OVER (PARTITION BY city_tier ORDER BY order_day NULLS LAST) AS rise
    FROM rolled
)
SELECT city_tier, order_day, n AS daily_orders, ((20000 * k + n) // (2 * n)) / 100 AS daily_rto_rate_pct,
    n7 AS rolling_7d_orders, k7 AS rolling_7d_rtos, ((20000 * k7 + n7) // (2 * n7)) / 100 AS rolling_7d_rto_rate_pct,
    sign(rise) * ((2 * abs(rise) + n7) // (2 * n7)) / 100 AS rolling_rate_change_vs_prior_day_pp
FROM moved
