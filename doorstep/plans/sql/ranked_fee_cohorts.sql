-- Shared step: the cohorts of the enclosing query's table "scored", by mean risk.
SELECT *, risk_rank <= 2 AS in_top2_cohort
FROM (
    SELECT payment_method, city_tier, item_category, count(*) AS orders, avg(rto_prob) AS mean_rto_prob,
        (row_number() OVER (ORDER BY round(avg(rto_prob), 9) DESC, payment_method, city_tier, item_category))::INTEGER AS risk_rank
    FROM scored WHERE payment_method IS NOT NULL AND city_tier IS NOT NULL AND item_category IS NOT NULL
    GROUP BY payment_method, city_tier, item_category
)
