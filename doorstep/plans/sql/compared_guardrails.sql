-- Shared step: the arms compared on each guardrail, from the enclosing query's table "units".
SELECT guardrail, count(*) FILTER (arm = 'Control') AS control_units, count(*) FILTER (arm = 'Control' AND hit) AS control_hits,
    control_hits / nullif(control_units, 0) AS control_rate,
    count(*) FILTER (arm = 'Variant') AS variant_units, count(*) FILTER (arm = 'Variant' AND hit) AS variant_hits,
    variant_hits / nullif(variant_units, 0) AS variant_rate, variant_rate - control_rate AS difference,
    if(guardrail = 'uninstall', difference / nullif(sqrt(
        avg(hit::INTEGER) * (1 - avg(hit::INTEGER)) * (1 / nullif(control_units, 0) + 1 / nullif(variant_units, 0))
    ), 0), NULL) AS z_score,
    coalesce(if(guardrail <> 'abandonment', z_score > 1.96,
        50 * (variant_hits * control_units - control_hits * variant_units) > variant_units * control_units), false) AS breached
FROM unnest(['abandonment', 'uninstall', 'fee_contact']) AS guardrails (guardrail)
LEFT JOIN units USING (guardrail) GROUP BY guardrail
