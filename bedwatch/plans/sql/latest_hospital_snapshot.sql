SELECT r.id, r.hospital, r.rating,
       b.adult_occupied + b.pediatric_occupied AS used,
       b.adult_beds + b.pediatric_beds AS total
FROM rating r
JOIN hospital_beds b ON r.hospital = b.hospital
WHERE r.day = (SELECT MAX(day) FROM rating)
  AND b.collection_week = (SELECT MAX(collection_week) FROM hospital_beds)
