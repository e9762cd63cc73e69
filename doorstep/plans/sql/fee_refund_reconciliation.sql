WITH charged AS (
    SELECT order_session_id, order_id, coalesce(fee_charged_inr, 0) AS fee, refunded_inr, cause,
        if(cause IN ('courier', 'logistics'), fee, 0) AS due
    FROM {checkout_session_log} AS s LEFT JOIN return_reasons r ON s.rto_reason_code = r.rto_reason_code AND outcome = 'RTO'
    WHERE fee_charged_inr > 0 OR refunded_inr > 0
)
SELECT order_session_id, order_id, fee AS fee_charged_inr, refunded_inr, cause, due AS refund_due_inr,
    greatest(due - refunded_inr, 0) AS outstanding_inr,
    CASE WHEN refunded_inr > fee THEN 'over_refunded' WHEN outstanding_inr > 0 THEN 'owed' WHEN due > 0 THEN 'settled'
        WHEN refunded_inr > 0 THEN 'goodwill' ELSE 'kept' END AS refund_status
FROM charged
