-- Raw trips with their rate code name.
SELECT t.*, r.rate_code_name
FROM trip_extracts t LEFT JOIN rate_codes r ON t.rate_code_id = r.rate_code_id
