WITH scored AS {scored_orders} SELECT * FROM {ranked_fee_cohorts}
