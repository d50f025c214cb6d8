-- uses: incremental_catch_up
SELECT * EXCLUDE (round_number) FROM incremental_catch_up WHERE round_number = 1
