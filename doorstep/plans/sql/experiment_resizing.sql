WITH bases (basis, last_day) AS (VALUES ('day_3', 3), ('whole_log', NULL)), eligible AS (
    SELECT started_at::DATE - DATE '2025-08-31' AS day FROM {checkout_session_log}
    WHERE risk_band IN ('High', 'Very High') AND user_id IS NOT NULL
), volumes AS (
    SELECT basis, count(day) AS eligible_sessions, count(day) / coalesce(last_day, max(day)) AS eligible_per_day
    FROM bases LEFT JOIN eligible ON day BETWEEN 1 AND coalesce(last_day, day) GROUP BY basis, last_day
), baseline AS (
    SELECT basis, user_id, net_profit_inr AS profit, profit - avg(profit) OVER (PARTITION BY basis) AS residual
    FROM bases JOIN {enrolled_sessions} ON experiment_day BETWEEN 1 AND coalesce(last_day, experiment_day)
    WHERE arm = 'Control' AND net_profit_inr IS NOT NULL
), moments AS (
    SELECT basis, avg(profit) AS mean, var_samp(profit) AS plain_variance FROM baseline GROUP BY basis
), spread AS (
    SELECT basis, sum(n) AS sessions, count(*) AS users,
        count(*) / nullif(count(*) - 1, 0) * sum(residual ** 2) / sum(n) AS variance
    FROM (SELECT basis, count(*) AS n, sum(residual) AS residual FROM baseline GROUP BY basis, user_id) GROUP BY basis
)
SELECT basis, eligible_sessions, eligible_per_day, coalesce(sessions, 0)::BIGINT AS baseline_sessions,
    coalesce(users, 0) AS baseline_users, mean AS mean_profit_inr, sqrt(plain_variance) AS sd_profit_inr,
    0.05 * abs(mean) AS mde_inr, variance / nullif(plain_variance, 0) AS design_effect,
    ceil(2 * (1.959964 + 0.841621) ** 2 * variance / nullif(mde_inr, 0) ** 2)::BIGINT AS sessions_per_arm,
    ceil(sessions_per_arm / nullif(eligible_per_day / 2, 0))::BIGINT AS duration_days,
    DATE '2025-09-02' + if(duration_days <= DATE '9999-12-31' - DATE '2025-09-02', duration_days, NULL)::INTEGER AS end_date
FROM volumes LEFT JOIN moments USING (basis) LEFT JOIN spread USING (basis)
