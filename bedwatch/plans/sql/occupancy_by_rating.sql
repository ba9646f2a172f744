WITH r AS (SELECT hospital, rating FROM rating WHERE day = (SELECT MAX(day) FROM rating)),
b AS (SELECT * FROM hospital_beds WHERE collection_week = (SELECT MAX(collection_week) FROM hospital_beds)),
g AS (
  SELECT r.rating,
         SUM(b.adult_occupied) + SUM(b.pediatric_occupied) AS used,
         SUM(b.adult_beds) + SUM(b.pediatric_beds) AS total
  FROM r JOIN b ON r.hospital = b.hospital
  GROUP BY r.rating)
SELECT rating, used, total, used / NULLIF(total, 0) AS fraction
FROM g
ORDER BY rating ASC NULLS LAST
