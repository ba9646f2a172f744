SELECT ownership, collection_week, used / NULLIF(total, 0) AS utilization
FROM (
  SELECT h.ownership, b.collection_week,
         SUM(b.adult_occupied) + SUM(b.pediatric_occupied) AS used,
         SUM(b.adult_beds) + SUM(b.pediatric_beds) AS total
  FROM hospital_beds b JOIN hospital h ON h.hospital_pk = b.hospital
  GROUP BY h.ownership, b.collection_week)
ORDER BY ownership ASC NULLS LAST, collection_week
