WITH scored AS {scored_orders}
SELECT order_id, rto_prob, segment, profit_no_intervention, in_top2_cohort, profit_static_fee50, dynamic_intervention,
    profit_dynamic
FROM {treated_orders}
