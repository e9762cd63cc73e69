SELECT * FROM {cohort_stats} WHERE order_count >= 1000
ORDER BY rto_rate_pct DESC, payment_method NULLS LAST, city_tier NULLS LAST, item_category NULLS LAST, time_of_day NULLS LAST
LIMIT 5
