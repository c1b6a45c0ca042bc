-- The outline of each account's history.
WITH entries AS (
    SELECT *, row_number() OVER in_order AS entry_no, kind <> lag(kind) OVER in_order AS changed
    FROM {{history_entries}}
    WINDOW in_order AS (PARTITION BY user_id ORDER BY happened_at NULLS FIRST, kind_no, row_id)
)
SELECT user_id, email, count(entry_no) AS entry_count, min_by(kind, entry_no) AS first_kind,
       min_by(row_id, entry_no) AS first_row_id, max_by(kind, entry_no) AS last_kind,
       max_by(row_id, entry_no) AS last_row_id, count(*) FILTER (changed) AS kind_changes
FROM app_users LEFT JOIN entries USING (user_id)
GROUP BY user_id, email
