WITH dynamic AS {best_action_per_order}, candidates AS (SELECT * FROM {scored_orders} JOIN dynamic USING (order_id)), best AS (
    SELECT * FROM {priced_options}
    WHERE intervention = 'No_Friction' OR (live_score > 45 AND payment_method = 'CoD' AND order_value_inr IS NOT NULL
        AND intervention <> 'COD_Restriction' AND NOT (harsh AND high_ltv))
    QUALIFY profit IS NULL OR profit >= max(profit) OVER (PARTITION BY order_id) - 1e-9
)
SELECT order_id, risk_band, intervention AS gated_intervention, profit AS profit_gated, profit_dynamic - profit AS profit_given_up
FROM best
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY intervention <> 'Prepaid_Incentive', listed) = 1
