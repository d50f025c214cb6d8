-- The compass sectors as plain ranges; north takes both ends.
SELECT * FROM (VALUES
    ('N', 'North', '-inf'::DOUBLE, 22.5),
    ('NE', 'Northeast', 22.5, 67.5),
    ('E', 'East', 67.5, 112.5),
    ('SE', 'Southeast', 112.5, 157.5),
    ('S', 'South', 157.5, 202.5),
    ('SW', 'Southwest', 202.5, 247.5),
    ('W', 'West', 247.5, 292.5),
    ('NW', 'Northwest', 292.5, 337.5),
    ('N', 'North', 337.5, NULL)
) AS sectors(wind_sector, wind_sector_name, from_degree, below_degree)
