-- uses: configured_sources
WITH marks AS (
    SELECT source_key, coalesce(own.watermark_date, former.watermark_date) AS w,
           coalesce((SELECT watermark_date FROM watermarks WHERE watermark_key = 'incremental'),
                    (SELECT watermark_date FROM watermarks
                     WHERE watermark_key = 'legacy_incremental')) AS g
    FROM configured_sources
    LEFT JOIN watermarks own ON own.watermark_key = 'incremental:' || source_key
    LEFT JOIN watermarks former ON former.watermark_key = 'legacy_incremental:' || source_key
), starts AS (
    SELECT *,
           CASE WHEN w IS NULL THEN coalesce(g + 1, DATE '2020-01-01')
                WHEN g > w THEN g + 1 ELSE w + 1 END AS resume,
           w IS NOT NULL AND resume > DATE '2026-03-12' AS is_clamped
    FROM marks
)
SELECT source_key, w AS watermark_date,
       CASE WHEN w IS NULL THEN if(g IS NULL, 'bootstrap_start', 'legacy_global_watermark')
            WHEN g > w THEN 'stored_watermark_promoted_from_legacy'
            ELSE 'stored_watermark' END || if(is_clamped, '_clamped_today', '') AS reason,
       if(is_clamped, DATE '2026-03-12', resume) AS from_date,
       least(DATE '2026-03-12', from_date + 30) AS to_date,
       if(from_date <= DATE '2026-03-12', least(to_date, DATE '2026-03-11'), NULL) AS target_date,
       from_date <= DATE '2026-03-12' AS has_work
FROM starts
