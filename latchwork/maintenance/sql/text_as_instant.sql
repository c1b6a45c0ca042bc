-- An expression: the column `text` as a UTC instant if it is a real one in ISO-8601 with a zone.
CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-][01]\d:[0-5]\d)')
     THEN make_timestamp(epoch_us(try_cast(text AS TIMESTAMPTZ))) END
