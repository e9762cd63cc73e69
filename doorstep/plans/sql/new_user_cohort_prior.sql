WITH daily AS (
    SELECT city_tier, item_category, time_of_day, order_date::DATE AS order_day, count(rto_status) AS resolved,
        count(*) FILTER (rto_status) AS returned
    FROM placed_orders GROUP BY ALL
), evidence AS (
    SELECT order_id, nullif(sum(resolved), 0)::BIGINT AS n, sum(returned) / n AS p
    FROM placed_orders o LEFT JOIN daily d
        ON o.city_tier IS NOT DISTINCT FROM d.city_tier AND o.item_category IS NOT DISTINCT FROM d.item_category
        AND o.time_of_day IS NOT DISTINCT FROM d.time_of_day AND d.order_day < o.order_date::DATE
    WHERE is_first_order GROUP BY order_id
), wilson AS (
    SELECT *, (p + 3.8416 / (2 * n)) / (1 + 3.8416 / n) AS centre,
        1.96 * sqrt(p * (1 - p) / n + 3.8416 / (4 * n * n)) / (1 + 3.8416 / n) AS reach
    FROM evidence
)
SELECT order_id, coalesce(n, 0) AS evidence_orders, p AS prior_rto_rate, if(p > 0, centre - reach, 0) AS prior_low,
    coalesce(centre + reach, 1) AS prior_high, 'Prepaid_Incentive' AS default_intervention
FROM wilson
