-- Mappings that have a token.
SELECT lock_id, user_id, fcm_id FROM lock_user_mapping WHERE fcm_id IS NOT NULL
