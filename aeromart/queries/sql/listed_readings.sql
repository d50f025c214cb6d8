-- uses: stitch_windows, source_registry
-- The stitched readings of sources that the station catalog lists.
SELECT source_key, s.*, observed_at::DATE AS day
FROM stitch_windows s JOIN source_registry USING (source_type, station_id)
WHERE error IS NULL
