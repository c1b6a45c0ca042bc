-- The export holds the list unchanged.
SELECT * FROM {{list_campaigns}}
