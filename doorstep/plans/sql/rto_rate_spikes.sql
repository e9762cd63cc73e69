SELECT city_tier, order_day, daily_orders, rolling_7d_rto_rate_pct, rolling_rate_change_vs_prior_day_pp
FROM {rolling_rto_rate_by_tier}
WHERE order_day IS NOT NULL AND rolling_rate_change_vs_prior_day_pp > 3
