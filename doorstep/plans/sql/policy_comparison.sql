WITH totals AS (
    SELECT unnest(['No Intervention', 'Static Fee', 'Dynamic']) AS policy, orders, priced, sums[1] AS baseline, unnest(sums) AS total
    FROM (
        SELECT count(*) AS orders, nullif(count(profit_dynamic), 0) AS priced,
            [sum(profit_no_intervention), sum(profit_static_fee50), sum(profit_dynamic)] AS sums
        FROM {intervention_results_from_scores}
    )
)
SELECT policy, orders, total AS total_expected_profit_inr, total / priced AS profit_per_order_inr,
    total - baseline AS incremental_profit_vs_baseline_inr, 100 * (total - baseline) / nullif(baseline, 0) AS incremental_pct
FROM totals
