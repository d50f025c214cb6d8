-- uses: wide_load_replace
SELECT * FROM wide_load_replace
UNION ALL
SELECT * FROM wide_hours ANTI JOIN wide_load_replace USING (station_id, observed_at)
