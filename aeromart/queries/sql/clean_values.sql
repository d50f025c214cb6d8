-- uses: payload_rows
WITH texts AS (
    SELECT payload_id, position,
           regexp_replace(coalesce(value_text, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
               AS raw_value,
           trim(raw_value, '"') AS unquoted,
           replace(regexp_replace(unquoted, '[ \x{A0}\x{202F}]', '', 'g'), ',', '.') AS compact
    FROM payload_rows WHERE is_object
)
SELECT payload_id, position, raw_value,
       CASE WHEN regexp_full_match(compact, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(TRY_CAST(compact AS DOUBLE))
            THEN TRY_CAST(compact AS DOUBLE) END AS value_numeric,
       value_numeric IS NULL AND unquoted NOT IN ('', '-', 'NA', 'N/A', 'null', 'NULL') AS is_invalid
FROM texts
