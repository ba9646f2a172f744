WITH span AS (
    SELECT hospital, min(collection_week) AS first_week, max(collection_week) AS last_week
    FROM hospital_beds
    GROUP BY hospital
), weeks AS (
    SELECT DISTINCT collection_week FROM hospital_beds
)
SELECT s.hospital, s.first_week, s.last_week, count(*) AS skipped,
       list(w.collection_week ORDER BY w.collection_week) AS skipped_weeks
FROM span s
JOIN weeks w ON w.collection_week BETWEEN s.first_week AND s.last_week
WHERE NOT EXISTS (
    SELECT 1 FROM hospital_beds b WHERE b.hospital = s.hospital AND b.collection_week = w.collection_week
)
GROUP BY ALL
