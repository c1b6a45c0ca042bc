-- A stream records the same clicks as a batch load.
SELECT * FROM {{accepted_clicks}}
