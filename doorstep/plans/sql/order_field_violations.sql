SELECT order_id, rule_name FROM {order_rule_checks} WHERE checked AND NOT passed
