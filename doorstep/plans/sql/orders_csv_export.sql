-- CSV cannot tell empty text from null, and times are written to the second.
SELECT * REPLACE (
    date_trunc('second', order_date) AS order_date, nullif(order_id, '') AS order_id, nullif(user_id, '') AS user_id,
    nullif(city_tier, '') AS city_tier, nullif(item_category, '') AS item_category,
    nullif(payment_method, '') AS payment_method, nullif(time_of_day, '') AS time_of_day,
    nullif(device_os, '') AS device_os, nullif(app_version, '') AS app_version,
    nullif(seller_type, '') AS seller_type, nullif(warehouse_zone, '') AS warehouse_zone,
    nullif(new_vs_returning_user, '') AS new_vs_returning_user
)
FROM placed_orders
