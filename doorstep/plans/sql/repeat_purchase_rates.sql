WITH anchors AS (
    SELECT * FROM {readout_sessions} QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY started_at, order_session_id) = 1
), observed AS (
    SELECT arm, horizon_days, EXISTS (
        SELECT 1 FROM placed_orders o
        WHERE o.user_id = a.user_id AND o.order_id IS DISTINCT FROM a.order_id
            AND o.order_date > started_at AND o.order_date <= started_at + to_days(horizon_days)
    ) AS repeated
    FROM (SELECT *, unnest([30, 60]) AS horizon_days FROM anchors) AS a
    WHERE started_at + to_days(horizon_days) <= (SELECT max(order_date) FROM placed_orders)
)
SELECT arm, horizon_days, count(repeated) AS observed_users, count(*) FILTER (repeated) AS repeat_users,
    avg(repeated::INTEGER) AS repeat_rate
FROM (VALUES ('Control', 30), ('Control', 60), ('Variant', 30), ('Variant', 60)) AS cells (arm, horizon_days)
LEFT JOIN observed USING (arm, horizon_days) GROUP BY arm, horizon_days
