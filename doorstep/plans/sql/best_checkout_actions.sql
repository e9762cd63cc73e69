-- Shared step: the best allowed action for each session of the enclosing query's table "candidates" that can be priced.
SELECT order_session_id, arg_min(intervention, listed) AS best
FROM (
    SELECT * FROM {priced_options}
    WHERE rto_prob IS NOT NULL AND intervention <> 'COD_Restriction' AND (harsh AND high_ltv) IS NOT TRUE
    QUALIFY profit >= max(profit) OVER (PARTITION BY order_session_id) - 1e-9
)
GROUP BY order_session_id
