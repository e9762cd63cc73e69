WITH calls AS (
    SELECT *, count(*) OVER (PARTITION BY risk_band) AS band_size FROM {typed_events} WHERE event_name = 'rto_risk_scored'
)
SELECT risk_band, factor, count(DISTINCT event_id) AS event_count,
    count(DISTINCT event_id) FILTER (top_risk_factors[1] = factor) AS first_place_count,
    event_count / max(band_size) AS share_of_band
FROM (SELECT *, unnest(top_risk_factors) AS factor FROM calls)
WHERE factor IS NOT NULL GROUP BY risk_band, factor
