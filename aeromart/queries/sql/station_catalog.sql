WITH documents AS (
    SELECT document_id, TRY_CAST(regexp_replace(body, '^\x{FEFF}', '') AS JSON) -> 'features' AS list
    FROM station_catalogs
), features AS (
    SELECT document_id, unnest(list::JSON[]) AS feature,
           unnest(range(json_array_length(list)::BIGINT)) AS position
    FROM documents WHERE json_type(list) = 'ARRAY'
), listings AS (
    SELECT document_id, position, feature -> 'properties' AS properties,
           TRY_CAST(regexp_extract(feature ->> 'id', '^[\s\pZ]*([+-]?\d+)[\s\pZ]*$', 1) AS BIGINT)
               AS station_id
    FROM features
)
SELECT station_id,
       regexp_replace(coalesce(nullif(properties ->> 'name', ''), 'station_' || station_id),
                      '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS station_name,
       regexp_replace(coalesce(properties ->> 'type', ''),
                      '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS station_type,
       regexp_replace(coalesce(properties ->> 'site_code', ''),
                      '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS site_code,
       coalesce(array_to_string(
           [TRY_CAST(regexp_extract(entry, '^[\s\pZ]*([+-]?\d+)[\s\pZ]*$', 1) AS BIGINT)
            FOR entry IN json_extract_string(properties, '$.indicators[*]')], ','), '')
           AS indicator_ids
FROM listings
WHERE station_id IS NOT NULL AND json_type(properties) = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY document_id DESC, position DESC) = 1
