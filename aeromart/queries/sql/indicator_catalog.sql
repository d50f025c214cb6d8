-- uses: indicator_listings
WITH cleaned AS (
    SELECT api_type, indicator_id, nullif(plain_label(name), '') AS name,
           nullif(plain_label(formula), '') AS formula, 'indicator_' || indicator_id AS fallback
    FROM indicator_listings
), coded AS (
    SELECT api_type, indicator_id, label_code(coalesce(formula, name, fallback)) AS indicator_code,
           coalesce(name, formula, fallback) AS indicator_name
    FROM cleaned
)
SELECT *, count(*) OVER (PARTITION BY api_type, indicator_code) AS ids_with_code FROM coded
