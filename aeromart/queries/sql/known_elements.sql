-- uses: typed_elements
-- Each element with its code, if it is one of the simple loader's nine indicators.
SELECT * FROM typed_elements
LEFT JOIN (VALUES (21, 'pm10'), (23, 'pm2_5'), (4, 'co'), (3, 'no2'), (1, 'so2'), (6, 'o3'),
                  (37, 'wd10'), (41, 'ws10'), (66, 'temp')) AS known(indicator_id, indicator_code)
    USING (indicator_id)
