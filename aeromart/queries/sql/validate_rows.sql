-- uses: payload_documents, typed_elements, indicator_listings
SELECT * FROM (
    SELECT payload_id, 0 AS position,
           CASE WHEN document IS NULL THEN 'invalid_json'
                WHEN json_type(document) <> 'ARRAY' THEN 'not_a_list' END AS error
    FROM payload_documents
    UNION ALL
    SELECT payload_id, position,
           CASE WHEN NOT is_object THEN 'not_an_object'
                WHEN reported_station IS NULL THEN 'bad_station'
                WHEN reported_station <> station_id THEN 'wrong_station'
                WHEN observed_at IS NULL THEN 'bad_timestamp'
                WHEN indicator_id IS NULL THEN 'bad_indicator'
                WHEN is_invalid THEN 'bad_number'
                WHEN name IS NULL THEN 'unknown_indicator' END
    FROM typed_elements LEFT JOIN indicator_listings USING (api_type, indicator_id)
) WHERE error IS NOT NULL
