SELECT *, ceil(orders_per_arm / nullif(eligible_per_day / 2, 0))::BIGINT AS duration_days
FROM (
    SELECT count(*) AS eligible_orders, avg(profit) AS mean_profit_inr, stddev_samp(profit) AS sd_profit_inr,
        0.05 * abs(mean_profit_inr) AS mde_inr,
        ceil(2 * ((1.959964 + 0.841621) * sd_profit_inr / nullif(mde_inr, 0)) ** 2)::BIGINT AS orders_per_arm,
        count(*) / (SELECT max(order_date)::DATE - min(order_date)::DATE + 1 FROM placed_orders) AS eligible_per_day
    FROM {eligible_order_profits}
)
