-- Each payload with its body as JSON, or null if it is not valid.
SELECT * EXCLUDE (body), TRY_CAST(regexp_replace(body, '^\x{FEFF}', '') AS JSON) AS document
FROM payloads
