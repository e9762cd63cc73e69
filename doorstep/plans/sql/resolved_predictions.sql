-- Shared step: what each outside model said about each resolved order.
SELECT * FROM (
    SELECT rto_status::INTEGER AS y, unnest(['live', 'shadow']) AS model, unnest([live_score / 100, shadow_probability]) AS p
    FROM placed_orders JOIN order_scores USING (order_id)
)
WHERE y IS NOT NULL AND p IS NOT NULL
