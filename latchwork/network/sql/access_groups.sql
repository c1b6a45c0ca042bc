-- Each user's group, found by passing the smallest id on to neighbours until nothing changes.
WITH RECURSIVE links AS MATERIALIZED {{lock_neighbours}}, members (user_id, group_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM links
    UNION ALL
    SELECT neighbour, min(members.group_id)
    FROM members JOIN links USING (user_id) JOIN recurring.members known ON known.user_id = neighbour
    WHERE members.group_id < known.group_id
    GROUP BY neighbour
), totals AS (
    SELECT group_id, count(DISTINCT user_id) AS group_users, count(DISTINCT lock_id) AS group_locks,
           count(DISTINCT user_id) FILTER (fcm_id <> '') AS reachable_users
    FROM members JOIN lock_user_mapping USING (user_id)
    GROUP BY group_id
)
FROM members JOIN totals USING (group_id)
