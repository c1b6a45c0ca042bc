-- A stream records the same checks as a batch load.
SELECT * RENAME (received_at AS checked_at) FROM {{attribute_checks}}
