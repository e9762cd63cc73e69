SELECT order_id, period_id, risk_band AS standard_band,
    CASE WHEN period_id IS NULL THEN risk_band WHEN live_score <= low_max THEN 'Low'
        WHEN live_score <= medium_max THEN 'Medium' WHEN live_score <= high_max THEN 'High' ELSE 'Very High' END AS seasonal_band
FROM {scored_orders} LEFT JOIN band_calendar ON valid_from <= order_date AND coalesce(valid_to, 'infinity') > order_date
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY valid_from DESC, period_id DESC) = 1
