SELECT order_dow, order_hour,
    CASE WHEN order_hour BETWEEN 5 AND 11 THEN 'Morning' WHEN order_hour BETWEEN 12 AND 16 THEN 'Afternoon'
        WHEN order_hour BETWEEN 17 AND 21 THEN 'Evening' ELSE 'Late_Night' END AS day_part,
    count(*) AS orders, avg(CASE payment_method WHEN 'CoD' THEN 1 WHEN 'Prepaid' THEN 0 END) AS cod_share,
    avg(rto_status::INTEGER) AS rto_rate
FROM (SELECT *, (isodow(order_date) - 1)::INTEGER AS order_dow, hour(order_date)::INTEGER AS order_hour FROM placed_orders)
WHERE order_date IS NOT NULL
GROUP BY order_dow, order_hour
