WITH cells AS (
    SELECT order_id, rto_status, unnest(range(8)) AS place,
        unnest(['city_tier', 'item_category', 'payment_method', 'time_of_day', 'device_os', 'seller_type',
            'warehouse_zone', 'new_vs_returning_user']) AS name,
        unnest([city_tier, item_category, payment_method, time_of_day, device_os, seller_type,
            warehouse_zone, new_vs_returning_user]) AS level
    FROM placed_orders
), indicators AS (
    SELECT * FROM (SELECT DISTINCT place, name, level FROM cells WHERE rto_status IS NOT NULL AND level IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY level) > 1
)
SELECT order_id, feature_index, name || '_' || level AS feature
FROM cells
JOIN (SELECT *, (row_number() OVER (ORDER BY place, level) - 1)::INTEGER AS feature_index FROM indicators) USING (name, level)
