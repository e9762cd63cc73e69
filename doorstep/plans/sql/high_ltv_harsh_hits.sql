WITH scored AS {scored_orders}, valuable AS (
    SELECT user_id, unnest(['Static Fee', 'Dynamic', 'Dynamic Without Guardrail']) AS policy,
        unnest([static_intervention, dynamic_intervention, unconstrained_intervention]) IN ('Fee_50_COD', 'COD_Restriction') AS hit
    FROM {treated_orders} WHERE high_ltv
)
SELECT policy, count(hit) AS high_ltv_orders, count(*) FILTER (hit) AS orders_hit, count(DISTINCT user_id) FILTER (hit) AS users_hit
FROM unnest(['Static Fee', 'Dynamic', 'Dynamic Without Guardrail']) AS policies (policy) LEFT JOIN valuable USING (policy)
GROUP BY policy
