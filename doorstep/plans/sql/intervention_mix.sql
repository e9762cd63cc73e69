SELECT dynamic_intervention, count(*) AS orders, 100 * count(*) / sum(count(*)) OVER () AS share_pct,
    count(*) FILTER (guardrail_triggered) AS guardrail_orders
FROM {best_action_per_order} GROUP BY dynamic_intervention
