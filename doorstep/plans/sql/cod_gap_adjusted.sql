WITH members AS (
    SELECT payment_method, rto_status::INTEGER AS returned,
        unnest(['nothing', 'city_tier', 'pincode', 'month', 'user_id']) AS held_constant,
        unnest(['all', city_tier, pincode::VARCHAR, strftime(order_date, '%Y-%m'), user_id]) AS stratum
    FROM placed_orders WHERE rto_status IS NOT NULL AND payment_method IN ('CoD', 'Prepaid')
), mixed AS (
    SELECT held_constant, count(*) AS n, avg(returned) FILTER (payment_method = 'CoD') AS cod,
        avg(returned) FILTER (payment_method = 'Prepaid') AS prepaid
    FROM members WHERE stratum IS NOT NULL
    GROUP BY held_constant, stratum HAVING count(DISTINCT payment_method) = 2
)
SELECT held_constant, count(n) AS strata, coalesce(sum(n), 0)::BIGINT AS orders, sum(n * cod) / sum(n) AS cod_rate,
    sum(n * prepaid) / sum(n) AS prepaid_rate, cod_rate - prepaid_rate AS rate_gap
FROM unnest(['nothing', 'city_tier', 'pincode', 'month', 'user_id']) AS attributes (held_constant)
LEFT JOIN mixed USING (held_constant)
GROUP BY held_constant
