-- The last listing of each indicator id, not yet cleaned.
WITH documents AS (
    SELECT document_id, api_type, TRY_CAST(regexp_replace(body, '^\x{FEFF}', '') AS JSON) AS list
    FROM indicator_catalogs
), entries AS (
    SELECT document_id, api_type, unnest(list::JSON[]) AS entry,
           unnest(range(json_array_length(list)::BIGINT)) AS position
    FROM documents WHERE json_type(list) = 'ARRAY'
)
SELECT api_type,
       TRY_CAST(regexp_extract(entry ->> 'id', '^[\s\pZ]*([+-]?\d+)[\s\pZ]*$', 1) AS BIGINT)
           AS indicator_id,
       coalesce(entry ->> 'name', '') AS name, coalesce(entry ->> 'formula', '') AS formula
FROM entries
WHERE indicator_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY api_type, indicator_id ORDER BY document_id DESC, position DESC) = 1
