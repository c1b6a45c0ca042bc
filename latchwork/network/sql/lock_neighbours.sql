-- Every two users who share a lock, each user with themselves included.
SELECT DISTINCT a.user_id, b.user_id AS neighbour FROM lock_user_mapping a JOIN lock_user_mapping b USING (lock_id)
