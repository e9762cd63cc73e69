WITH judged AS (
    SELECT arm, unnest(['conversion', 'rto', 'prepaid_share', 'cod_to_prepaid', 'fee_refund']) AS metric, unnest([
        completed,
        if(completed AND outcome IN ('RTO', 'Delivered'), outcome = 'RTO', NULL),
        if(completed AND final_payment_method IN ('CoD', 'Prepaid'), final_payment_method = 'Prepaid', NULL),
        if(completed AND final_payment_method IN ('CoD', 'Prepaid') AND default_payment_method = 'CoD',
            final_payment_method = 'Prepaid', NULL),
        if(fee_charged_inr > 0, refunded_inr > 0, NULL)
    ]) AS hit
    FROM {readout_sessions} LEFT JOIN checkout_requests USING (order_session_id)
)
SELECT metric, count(hit) FILTER (arm = 'Control') AS control_base, count(*) FILTER (arm = 'Control' AND hit) AS control_hits,
    control_hits / nullif(control_base, 0) AS control_rate,
    count(hit) FILTER (arm = 'Variant') AS variant_base, count(*) FILTER (arm = 'Variant' AND hit) AS variant_hits,
    variant_hits / nullif(variant_base, 0) AS variant_rate, variant_rate - control_rate AS difference
FROM unnest(['conversion', 'rto', 'prepaid_share', 'cod_to_prepaid', 'fee_refund']) AS metrics (metric)
LEFT JOIN judged USING (metric) GROUP BY metric
