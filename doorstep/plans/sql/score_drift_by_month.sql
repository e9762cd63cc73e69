WITH dated AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, live_score, risk_band, rto_status::INTEGER AS y
    FROM {scored_orders} WHERE order_date IS NOT NULL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY order_month, y IS NULL ORDER BY live_score)
        + (count(*) OVER (PARTITION BY order_month, y IS NULL, live_score) - 1) / 2 AS midrank
    FROM dated
), months AS (
    SELECT order_month, count(*) AS orders, avg(live_score) AS mean_score, avg(y) AS rto_rate,
        (sum(y * midrank) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS roc_auc
    FROM ranked GROUP BY order_month
), shares AS (
    SELECT order_month, band, (count(*) FILTER (risk_band = band) + 0.5e0) / (count(*) + 2) AS s
    FROM (SELECT *, unnest(['Low', 'Medium', 'High', 'Very High']) AS band FROM dated) GROUP BY order_month, band
), stability AS (
    SELECT order_month, sum((s - b) * ln(s / b)) AS band_psi
    FROM (SELECT *, first(s) OVER (PARTITION BY band ORDER BY order_month) AS b FROM shares) GROUP BY order_month
)
SELECT * FROM months JOIN stability USING (order_month)
