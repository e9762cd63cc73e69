-- Shared step: each row of the enclosing query's table "candidates" under each of the five interventions.
SELECT *, least(greatest(1 - conversion_drop, 0.01), 1) AS c, least(rto_prob * (1 - reduction), 0.98) AS a,
    c * (0.18e0 * order_value_inr - 0.06e0 * order_value_inr - a * (100 + 0.04e0 * order_value_inr) + fee * c)
        - (1 - c) * 0.18 * order_value_inr AS profit,
    intervention IN ('Fee_50_COD', 'COD_Restriction') AS harsh
FROM (
    SELECT *, unnest(range(5)) AS listed,
        unnest(['No_Friction', 'Fee_20_COD', 'Fee_50_COD', 'Prepaid_Incentive', 'COD_Restriction']) AS intervention,
        unnest([0, 0.05, 0.10, -0.03, 0.35])::DOUBLE AS conversion_drop,
        unnest([0, 0.15, 0.30, 0.55, 1])::DOUBLE AS reduction,
        unnest([0, 20, 50, 0, 0]) AS fee
    FROM candidates
)
