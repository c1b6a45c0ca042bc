-- A search outwards from each stranded lock by itself, which goes no further than a reachable user.
WITH RECURSIVE links AS MATERIALIZED {{lock_neighbours}}, stranded AS MATERIALIZED (
    SELECT lock_id FROM {{unreachable_stale_locks}}
), reachable AS MATERIALIZED (
    SELECT DISTINCT user_id FROM lock_user_mapping WHERE fcm_id <> ''
), found (lock_id, user_id, hops) USING KEY (lock_id, user_id) AS (
    SELECT lock_id, user_id, 0 FROM stranded JOIN lock_user_mapping USING (lock_id)
    UNION ALL
    SELECT DISTINCT found.lock_id, neighbour, found.hops + 1
    FROM found ANTI JOIN reachable USING (user_id) JOIN links USING (user_id)
    ANTI JOIN recurring.found known ON known.lock_id = found.lock_id AND known.user_id = neighbour
)
SELECT lock_id, first(user_id ORDER BY hops, user_id) AS contact_user_id, min(hops) AS hops
FROM stranded LEFT JOIN (FROM found SEMI JOIN reachable USING (user_id)) USING (lock_id)
GROUP BY lock_id
