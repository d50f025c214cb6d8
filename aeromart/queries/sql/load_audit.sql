-- uses: run_payloads, offered_readings, source_registry
WITH runs AS (
    SELECT batch_id, source_key, source_type, station_id, succeeded,
           min(window_start) AS first_day, max(window_end) AS last_day, sum(rows_read) AS elements,
           count(DISTINCT (window_start, window_end, fetch_start, fetch_end))
               - count(DISTINCT (window_start, window_end)) AS split_events
    FROM run_payloads
    WHERE source_key IN (SELECT source_key FROM source_registry WHERE error IS NULL)
    GROUP BY ALL
), offered AS (
    SELECT batch_id, source_type, station_id, count(*) AS versions,
           count(DISTINCT (observed_at, indicator_code, local_hour_occurrence)) AS keys
    FROM offered_readings WHERE observed_at::DATE BETWEEN '2020-01-01' AND '2026-03-12'
    GROUP BY ALL
)
SELECT batch_id, source_key, source_type, station_id,
       (first_day || ' 00:00:00+00')::TIMESTAMPTZ AS window_start,
       (last_day || ' 23:59:59.999999+00')::TIMESTAMPTZ AS window_end,
       if(succeeded, elements, 0)::BIGINT AS rows_read, coalesce(keys, 0) AS records_upserted,
       coalesce(versions - keys, 0) AS duplicate_records, split_events,
       if(succeeded, 'success', 'failed') AS status,
       TIMESTAMPTZ '2026-03-12 12:15:00+00' AS created_at
FROM runs LEFT JOIN offered USING (batch_id, source_type, station_id)
