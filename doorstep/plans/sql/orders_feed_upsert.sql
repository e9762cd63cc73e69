WITH loaded AS {orders_csv_load}, altered AS (SELECT * FROM loaded EXCEPT SELECT * FROM placed_orders)
SELECT *, if(order_id IN (SELECT order_id FROM placed_orders), 'updated', 'inserted') AS change_kind FROM altered
UNION ALL
SELECT *, 'unchanged' FROM placed_orders WHERE order_id NOT IN (SELECT order_id FROM altered)
