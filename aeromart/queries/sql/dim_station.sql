SELECT * REPLACE (
    CASE WHEN lower(trim(is_default, ' ')) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
         WHEN lower(trim(is_default, ' ')) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false
    END AS is_default)
FROM station_register
