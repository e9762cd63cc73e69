SELECT city_tier, item_category, count(*) AS orders, count(*) FILTER (payment_method = 'CoD') AS cod_orders,
    (CASE city_tier WHEN 'Tier 1' THEN 0.35 WHEN 'Tier 2' THEN 0.55 WHEN 'Tier 3' THEN 0.72 END
        + if(item_category IN ('Electronics', 'Mobiles', 'Appliances'), 0.05, -0.03))::DOUBLE AS assumed_cod_share,
    cod_orders / count(*) AS actual_cod_share, actual_cod_share / assumed_cod_share AS actual_to_assumed
FROM placed_orders WHERE payment_method IN ('CoD', 'Prepaid')
GROUP BY city_tier, item_category
