-- The export holds the profiles unchanged.
SELECT * FROM {{user_engagement}}
