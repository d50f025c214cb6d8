-- uses: source_registry, indicator_catalog
WITH ids AS (
    SELECT DISTINCT source_key, api_type,
           TRY_CAST(unnest(string_split(indicator_ids, ',')) AS BIGINT) AS indicator_id
    FROM source_registry
), sightings AS (
    SELECT source_key, indicator_code, indicator_id, NULL::TIMESTAMP AS observed_at
    FROM ids JOIN indicator_catalog USING (api_type, indicator_id)
    UNION ALL
    SELECT source_key, indicator_code, NULL, observed_at
    FROM source_registry JOIN measurements USING (source_type, station_id) WHERE error IS NULL
)
SELECT source_key, indicator_code, count(indicator_id) AS listed_ids,
       count(observed_at) AS stored_rows, max(observed_at) AS last_observed_at,
       CASE WHEN stored_rows = 0 THEN 'listed_only' WHEN listed_ids = 0 THEN 'stored_only'
            ELSE 'both' END AS state
FROM sightings GROUP BY source_key, indicator_code
