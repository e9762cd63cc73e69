-- Shared step: the orders that have a live score.
SELECT *, live_score / 100 AS rto_prob,
    CASE WHEN live_score <= 20 THEN 'Low' WHEN live_score <= 45 THEN 'Medium'
        WHEN live_score <= 70 THEN 'High' ELSE 'Very High' END AS risk_band
FROM placed_orders JOIN order_scores USING (order_id)
WHERE live_score IS NOT NULL
