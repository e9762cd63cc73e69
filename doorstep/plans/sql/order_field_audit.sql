SELECT rule_name, count(*) FILTER (checks.checked) AS checked, count(*) FILTER (NOT checks.checked) AS skipped,
    count(*) FILTER (checks.checked AND NOT passed) AS failed,
    min(order_id) FILTER (checks.checked AND NOT passed) AS first_failed_order_id
FROM unnest([
    'time_of_day', 'discount', 'shipping', 'order_value', 'first_order', 'user_label', 'cod_returns', 'history_rate'
]) AS rules (rule_name)
LEFT JOIN {order_rule_checks} AS checks USING (rule_name)
GROUP BY rule_name
