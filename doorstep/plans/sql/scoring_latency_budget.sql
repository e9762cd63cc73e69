SELECT model_version, count(*) AS calls, count(latency_ms) AS timed_calls, quantile_cont(latency_ms, 0.5) AS p50_ms,
    quantile_cont(latency_ms, 0.95) AS p95_ms, quantile_cont(latency_ms, 0.99) AS p99_ms, max(latency_ms) AS max_ms,
    count(*) FILTER (latency_ms >= 150) AS over_budget_calls, avg((latency_ms >= 150)::INTEGER) AS over_budget_share
FROM {typed_events} WHERE event_name = 'rto_risk_scored' GROUP BY model_version
