WITH candidates AS {scored_orders}
SELECT order_id, intervention, c AS conversion_prob, a AS adj_rto_prob, profit AS expected_profit FROM {priced_options}
