-- uses: sound_elements, indicator_catalog
SELECT payload_id, position, source_type, station_id, observed_at,
       (row_number() OVER (PARTITION BY payload_id, observed_at, indicator_code ORDER BY position))
           ::INT AS local_hour_occurrence,
       indicator_code, indicator_name, value_numeric,
       sha1(concat_ws('|', source_type, station_id, strftime(observed_at, '%Y-%m-%dT%H:%M:%S'),
                      indicator_code, local_hour_occurrence, raw_value)) AS source_row_hash
FROM sound_elements JOIN indicator_catalog USING (api_type, indicator_id)
WHERE place = 'kept'
