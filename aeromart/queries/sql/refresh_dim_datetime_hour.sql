-- uses: measured_hours
SELECT m.*,
       CASE WHEN observed_at NOT IN (SELECT observed_at FROM legacy_hours) THEN 'inserted'
            WHEN observed_at IN (
                SELECT observed_at FROM (SELECT * FROM measured_hours
                                         INTERSECT SELECT * FROM legacy_hours)) THEN 'unchanged'
            ELSE 'repaired' END AS action
FROM measured_hours m
UNION ALL
SELECT *, 'retained' FROM legacy_hours ANTI JOIN measured_hours USING (observed_at)
