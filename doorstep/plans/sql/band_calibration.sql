SELECT risk_band, count(*) AS orders, count(*) FILTER (rto_status) AS rto_count,
    avg(rto_status::INTEGER) AS actual_rto_rate, avg(rto_prob) AS mean_predicted_rate
FROM {scored_orders} WHERE rto_status IS NOT NULL GROUP BY risk_band
