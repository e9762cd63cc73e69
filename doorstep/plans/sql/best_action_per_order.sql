WITH scored AS {scored_orders}
SELECT order_id, high_ltv, unconstrained_intervention, dynamic_intervention,
    unconstrained_intervention <> dynamic_intervention AS guardrail_triggered, profit_dynamic,
    profit_dynamic - profit_no_intervention AS expected_profit_delta
FROM {treated_orders}
