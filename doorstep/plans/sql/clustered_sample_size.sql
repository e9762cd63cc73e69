WITH profits AS {eligible_order_profits}, clusters AS (
    SELECT count(*) AS n, sum(profit - (SELECT avg(profit) FROM profits)) AS residual
    FROM profits GROUP BY user_id, if(user_id IS NULL, order_id, NULL)
), spread AS (
    SELECT coalesce(sum(n), 0)::BIGINT AS eligible_orders, count(*) AS eligible_users,
        count(*) / nullif(count(*) - 1, 0) * sum(residual ** 2) / sum(n) AS variance
    FROM clusters
)
SELECT *, ceil(orders_per_arm / nullif(eligible_per_day / 2, 0))::BIGINT AS duration_days
FROM (
    SELECT eligible_orders, eligible_users, variance / (SELECT nullif(var_samp(profit), 0) FROM profits) AS design_effect,
        ceil(2 * (1.959964 + 0.841621) ** 2 * variance / (SELECT nullif(0.05 * avg(profit), 0) ** 2 FROM profits))::BIGINT
            AS orders_per_arm,
        eligible_orders / (SELECT max(order_date)::DATE - min(order_date)::DATE + 1 FROM placed_orders) AS eligible_per_day
    FROM spread
)
