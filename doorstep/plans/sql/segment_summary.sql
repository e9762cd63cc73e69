WITH scored AS {scored_orders}
SELECT segment, count(*) AS orders, avg(rto_prob) AS avg_rto_prob, avg(customer_lifetime_value) AS avg_ltv,
    avg(t.profit_no_intervention) AS profit_no_intervention, avg(t.profit_dynamic) AS profit_dynamic,
    avg(t.profit_dynamic) - avg(t.profit_no_intervention) AS profit_lift_per_order,
    first(dynamic_intervention ORDER BY uses DESC, dynamic_intervention) AS most_common_intervention
FROM (SELECT *, count(*) OVER (PARTITION BY segment, dynamic_intervention) AS uses FROM {treated_orders}) AS t
GROUP BY segment
