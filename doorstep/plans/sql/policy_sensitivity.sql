WITH scored AS {scored_orders}, treated AS {treated_orders}, candidates AS (
    SELECT order_value_inr, rto_prob, profit_no_intervention, static_intervention, dynamic_intervention FROM treated
), scenarios AS (
    SELECT drop_factor, unnest([0, 0.25, 0.5, 0.75, 1])::DOUBLE AS reduction_factor
    FROM (SELECT unnest([0.5, 0.75, 1, 1.5, 2])::DOUBLE AS drop_factor)
), repriced AS (
    SELECT *, least(greatest(1 - conversion_drop * drop_factor, 0.01), 1) AS stays,
        least(rto_prob * (1 - reduction * reduction_factor), 0.98) AS risk,
        stays * (0.12e0 * order_value_inr - risk * (100 + 0.04e0 * order_value_inr) + fee * stays)
            - (1 - stays) * 0.18 * order_value_inr AS earned
    FROM (
        SELECT *, unnest((SELECT list(scenarios) FROM scenarios), recursive := true) FROM {priced_options}
        WHERE intervention IN (static_intervention, dynamic_intervention)
    )
)
SELECT drop_factor, reduction_factor,
    coalesce(sum(profit_no_intervention) FILTER (intervention = static_intervention), 0) AS baseline_total,
    coalesce(sum(earned) FILTER (intervention = static_intervention), 0) AS static_total,
    coalesce(sum(earned) FILTER (intervention = dynamic_intervention), 0) AS dynamic_total,
    count(*) FILTER (intervention = dynamic_intervention AND earned < profit_no_intervention - 1e-6) AS dynamic_losing_orders
FROM scenarios LEFT JOIN repriced USING (drop_factor, reduction_factor)
GROUP BY drop_factor, reduction_factor
