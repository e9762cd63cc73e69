WITH joined AS (
    SELECT user_id, arm, min(started_at) AS since FROM {readout_sessions} GROUP BY ALL
), heard AS (
    SELECT arm,
        (SELECT count(*) FROM support_tickets t WHERE t.user_id = u.user_id AND topic = 'cod_fee' AND opened_at >= since) AS tickets,
        (SELECT last(rating_value ORDER BY signal_time, signal_id) FROM app_signals s
            WHERE s.user_id = u.user_id AND signal_time >= since AND signal_type = 'rating' AND rating_value BETWEEN 1 AND 5) AS stars,
        (SELECT last(rating_value ORDER BY signal_time, signal_id) FROM app_signals s
            WHERE s.user_id = u.user_id AND signal_time >= since AND signal_type = 'nps' AND rating_value BETWEEN 0 AND 10) AS points
    FROM joined u
)
SELECT arm, count(*) AS users, sum(tickets)::BIGINT AS fee_tickets, count(*) FILTER (tickets > 0) AS fee_contact_users,
    fee_contact_users / users AS fee_contact_rate, count(stars) AS rating_users, avg(stars) AS mean_rating,
    count(points) AS nps_users, 100 * avg((points >= 9)::INTEGER - (points <= 6)::INTEGER) AS nps
FROM heard GROUP BY arm
