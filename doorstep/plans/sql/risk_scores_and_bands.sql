SELECT order_id, round_even(1000 * shadow_probability, 0) / 10 AS rto_risk_score,
    CASE WHEN rto_risk_score <= 20 THEN 'Low' WHEN rto_risk_score <= 45 THEN 'Medium'
        WHEN rto_risk_score <= 70 THEN 'High' WHEN rto_risk_score <= 100 THEN 'Very High' END AS risk_band
FROM order_scores
