WITH rates AS (
    SELECT arm, if(arm = 'Variant', intervention_type, NULL) AS intervention, count(*) AS n, avg(completed::INTEGER) AS conversion_rate,
        avg((outcome = 'RTO')::INTEGER) FILTER (completed AND outcome IN ('RTO', 'Delivered')) AS rto_rate
    FROM {readout_sessions} GROUP BY ALL
), assumed (intervention, conversion_drop, reduction) AS (
    VALUES ('Fee_20_COD', 0.05, 0.15), ('Fee_50_COD', 0.10, 0.30), ('Prepaid_Incentive', -0.03, 0.55)
)
SELECT intervention AS intervention_type, coalesce(n, 0) AS sessions, conversion_rate, rto_rate,
    1 - conversion_rate / (SELECT nullif(c.conversion_rate, 0) FROM rates c WHERE c.arm = 'Control') AS measured_conversion_drop,
    conversion_drop::DOUBLE AS assumed_conversion_drop,
    1 - rto_rate / (SELECT nullif(c.rto_rate, 0) FROM rates c WHERE c.arm = 'Control') AS measured_rto_reduction,
    reduction::DOUBLE AS assumed_rto_reduction
FROM assumed LEFT JOIN rates USING (intervention)
