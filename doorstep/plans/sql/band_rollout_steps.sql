WITH chosen AS (
    SELECT list_position(['Very High', 'High', 'Medium', 'Low'], risk_band) AS opens_at, user_id, intervention,
        intervention IN ('Fee_20_COD', 'Fee_50_COD', 'COD_Restriction') AS friction, 1 - conversion_prob AS lost,
        least(rto_prob, 0.98) - conversion_prob * adj_rto_prob AS avoided, expected_profit_delta AS gain
    FROM {scored_orders} JOIN {best_action_per_order} USING (order_id) JOIN {expected_profit_by_action} USING (order_id)
    WHERE intervention = dynamic_intervention AND order_value_inr IS NOT NULL
)
SELECT rollout_step, added_band, count(opens_at) AS eligible_orders,
    count(*) FILTER (intervention <> 'No_Friction') AS treated_orders, count(*) FILTER (friction) AS friction_orders,
    count(DISTINCT user_id) FILTER (friction) AS friction_users, coalesce(sum(lost), 0) AS expected_lost_orders,
    coalesce(sum(avoided), 0) AS expected_returns_avoided, coalesce(sum(gain), 0) AS gain_inr,
    coalesce(sum(gain) FILTER (opens_at = rollout_step), 0) AS step_gain_inr
FROM (VALUES (1, 'Very High'), (2, 'High'), (3, 'Medium'), (4, 'Low')) AS steps (rollout_step, added_band)
LEFT JOIN chosen ON opens_at <= rollout_step
GROUP BY rollout_step, added_band
