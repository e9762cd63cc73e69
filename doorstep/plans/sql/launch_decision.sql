WITH limits AS {abandonment_and_uninstall_guardrails}
SELECT *, CASE WHEN NOT sample_reached THEN 'ITERATE'
    WHEN effect_holds AND NOT abandonment_breached AND NOT uninstall_breached THEN 'GO' ELSE 'NO-GO' END AS decision
FROM (
    SELECT control_sessions, variant_sessions, effect, ci_low, ci_high,
        control_sessions >= 3734 AND variant_sessions >= 3734 AS sample_reached, coalesce(ci_low > 0, false) AS effect_holds,
        (SELECT breached FROM limits WHERE guardrail = 'abandonment') AS abandonment_breached,
        (SELECT breached FROM limits WHERE guardrail = 'uninstall') AS uninstall_breached
    FROM {primary_metric_effect}
)
