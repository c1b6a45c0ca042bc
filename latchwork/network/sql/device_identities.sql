-- Each user's identity, found by passing the smallest id on to the holders of the same token until nothing changes.
WITH RECURSIVE holdings AS MATERIALIZED (
    SELECT user_id, nullif(fcm_id, '') AS token FROM lock_user_mapping
    UNION SELECT user_id, nullif(fcm_id, '') FROM notification_logs
), members (user_id, identity_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM holdings
    UNION ALL
    SELECT other.user_id, min(members.identity_id)
    FROM members JOIN holdings USING (user_id) JOIN holdings other USING (token)
    JOIN recurring.members known ON known.user_id = other.user_id
    WHERE members.identity_id < known.identity_id
    GROUP BY other.user_id
), totals AS (
    SELECT identity_id, count(DISTINCT user_id) AS identity_users, count(DISTINCT token) AS identity_tokens
    FROM members JOIN holdings USING (user_id)
    GROUP BY identity_id
)
FROM members JOIN totals USING (identity_id)
