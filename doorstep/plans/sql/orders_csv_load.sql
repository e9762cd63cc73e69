WITH newest AS MATERIALIZED (
    SELECT arg_max(f, line_id) AS f FROM {judged_export_lines} WHERE reason IS NULL GROUP BY f[1]
)
SELECT f[1] AS order_id, f[2] AS user_id, f[3]::TIMESTAMP AS order_date, f[4] AS city_tier, f[5]::INTEGER AS pincode,
    f[6]::BIGINT AS order_value_inr, f[7]::BIGINT AS cart_value, f[8]::BIGINT AS discount_amount,
    f[9]::BIGINT AS shipping_fee, f[10] AS item_category, f[11] AS payment_method, f[12] AS time_of_day,
    f[13] AS device_os, f[14] AS app_version, f[15] AS seller_type, f[16] AS warehouse_zone,
    f[17]::DOUBLE AS delivery_distance_km, f[18]::INTEGER AS delivery_attempts, f[19]::INTEGER AS user_tenure_days,
    f[20]::BIGINT AS historical_orders, f[21]::BIGINT AS historical_rto_count, f[22]::DOUBLE AS historical_rto_rate,
    f[23]::BIGINT AS customer_lifetime_value, f[24]::BIGINT AS previous_cod_orders,
    f[25]::BIGINT AS previous_cod_rtos, f[26]::BOOLEAN AS is_first_order, f[27] AS new_vs_returning_user,
    f[28]::BOOLEAN AS rto_status
FROM newest
