WITH w AS (SELECT MAX(collection_week) AS latest FROM hospital_beds),
p AS (SELECT MAX(collection_week) AS prev FROM hospital_beds, w WHERE collection_week < w.latest)
SELECT w.latest AS week,
       (SELECT COUNT(*) FROM hospital_beds WHERE collection_week = w.latest) AS records,
       p.prev AS previous_week,
       CASE WHEN p.prev IS NULL THEN NULL
            ELSE (SELECT COUNT(*) FROM hospital_beds WHERE collection_week = p.prev) END AS previous_records
FROM w, p
WHERE w.latest IS NOT NULL
