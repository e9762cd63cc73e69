WITH numbers AS (
    SELECT order_id, rto_status, order_value_inr, cart_value, discount_amount, shipping_fee, delivery_distance_km,
        delivery_attempts, user_tenure_days, historical_orders, historical_rto_count, historical_rto_rate,
        customer_lifetime_value, previous_cod_orders, previous_cod_rtos, hour(order_date) AS order_hour,
        isodow(order_date) - 1 AS order_dow
    FROM placed_orders
)
SELECT order_id, coalesce(
    (COLUMNS(* EXCLUDE (order_id, rto_status))
        - avg(COLUMNS(* EXCLUDE (order_id, rto_status))) FILTER (rto_status IS NOT NULL) OVER ())
    / coalesce(nullif(stddev_pop(COLUMNS(* EXCLUDE (order_id, rto_status))) FILTER (rto_status IS NOT NULL) OVER (), 0), 1),
    0)
FROM numbers
