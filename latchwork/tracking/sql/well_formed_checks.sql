-- The battery-check requests that pass validation.
SELECT * EXCLUDE (reject_reason) FROM {{validate_checks}} WHERE reject_reason IS NULL
