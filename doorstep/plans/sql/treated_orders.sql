-- Shared step: the enclosing query's table "scored" with each order's segment and its treatment under every policy.
WITH candidates AS (
    SELECT *, coalesce(customer_lifetime_value >= ltv_p75, false) AS high_ltv, rto_prob >= rto_prob_p75 - 1e-12 AS high_risk
    FROM (
        SELECT *, (SELECT quantile_cont(rto_prob, 0.75) FROM scored) AS rto_prob_p75,
            (SELECT quantile_cont(customer_lifetime_value, 0.75) FROM scored) AS ltv_p75
        FROM scored
    )
), compared AS (
    SELECT *, profit >= max(profit) OVER (PARTITION BY order_id) - 1e-9 AS best_of_all,
        allowed AND profit >= max(profit) FILTER (allowed) OVER (PARTITION BY order_id) - 1e-9 AS best_allowed
    FROM (SELECT order_id, listed, intervention, profit, NOT (harsh AND high_ltv) AS allowed FROM {priced_options})
), chosen AS (
    SELECT order_id, max(profit) FILTER (intervention = 'No_Friction') AS profit_no_intervention,
        max(profit) FILTER (intervention = 'Fee_50_COD') AS profit_fee50,
        coalesce(arg_min(intervention, listed) FILTER (best_of_all), 'No_Friction') AS unconstrained_intervention,
        coalesce(arg_min(intervention, listed) FILTER (best_allowed), 'No_Friction') AS dynamic_intervention,
        arg_min(profit, listed) FILTER (best_allowed) AS profit_dynamic
    FROM compared GROUP BY order_id
)
SELECT candidates.*, chosen.* EXCLUDE (order_id), coalesce(risk_rank <= 2, false) AS in_top2_cohort,
    if(risk_rank <= 2 AND candidates.payment_method = 'CoD', 'Fee_50_COD', 'No_Friction') AS static_intervention,
    if(static_intervention = 'Fee_50_COD', profit_fee50, profit_no_intervention) AS profit_static_fee50,
    CASE WHEN high_risk AND high_ltv THEN 'High RTO / High LTV' WHEN high_risk THEN 'High RTO / Low LTV'
        WHEN high_ltv THEN 'Low RTO / High LTV' WHEN historical_orders <= 1 THEN 'New Users'
        WHEN historical_orders > 1 THEN 'Returning / Core' ELSE 'Other' END AS segment
FROM candidates JOIN chosen USING (order_id)
LEFT JOIN {ranked_fee_cohorts} USING (payment_method, city_tier, item_category)
