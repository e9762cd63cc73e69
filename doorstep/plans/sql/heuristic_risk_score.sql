SELECT order_id, raw_score,
    if(max(raw_score) OVER () > 0, least(greatest(raw_score / max(raw_score) OVER (), 0.01), 0.9), 0.01) AS rto_prob
FROM (
    SELECT order_id,
        if(payment_method = 'CoD', 0.30e0, 0) + if(city_tier = 'Tier 3', 0.20e0, 0)
            + if(item_category IN ('Electronics', 'Mobiles'), 0.15e0, 0) + if(hour(order_date) >= 22, 0.15e0, 0)
            + if(is_first_order, 0.10e0, 0) + 0.10 * coalesce(historical_rto_rate, 0) AS raw_score
    FROM placed_orders
)
