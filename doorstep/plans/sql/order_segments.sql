WITH scored AS {scored_orders} SELECT order_id, rto_prob_p75, ltv_p75, segment FROM {treated_orders}
