WITH RECURSIVE sightings AS (
    SELECT DISTINCT user_id, device_id FROM checkout_requests WHERE user_id IS NOT NULL
), reachable (origin, user_id) AS (
    SELECT user_id, user_id FROM sightings
    UNION
    SELECT origin, other.user_id FROM reachable JOIN sightings own USING (user_id) JOIN sightings other USING (device_id)
), members AS (
    SELECT user_id, min(origin) AS household_id FROM reachable GROUP BY user_id
)
SELECT user_id, household_id, count(*) OVER home AS household_size, arm, count(DISTINCT arm) OVER home = 2 AS mixed_arms
FROM members LEFT JOIN (SELECT DISTINCT user_id, arm FROM {enrolled_sessions}) USING (user_id)
WINDOW home AS (PARTITION BY household_id)
