-- uses: payload_documents
WITH elements AS (
    SELECT payload_id, unnest(json_extract(document, '$[*]')) AS element,
           unnest(range(json_array_length(document)::BIGINT))::INT + 1 AS position
    FROM payload_documents WHERE json_type(document) = 'ARRAY'
)
SELECT payload_id, position, coalesce(json_type(element) = 'OBJECT', false) AS is_object,
       element ->> 'measured' AS measured_text, element ->> 'value' AS value_text,
       element ->> 'station' AS station_text, element ->> 'indicator' AS indicator_text
FROM elements
