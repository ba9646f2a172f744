SELECT DISTINCT state FROM (
  SELECT h.state, b.collection_week,
         SUM(b.adult_occupied) + SUM(b.pediatric_occupied) AS used,
         SUM(b.adult_beds) + SUM(b.pediatric_beds) AS total
  FROM hospital_beds b JOIN hospital h ON h.hospital_pk = b.hospital
  GROUP BY h.state, b.collection_week)
WHERE state IS NOT NULL AND used / NULLIF(used + total, 0) IS NOT NULL
ORDER BY state
