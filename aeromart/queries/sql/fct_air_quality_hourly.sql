-- uses: clock_profile
SELECT * EXCLUDE (indicator_name) FROM clock_profile
