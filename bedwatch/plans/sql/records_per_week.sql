SELECT collection_week, COUNT(*) AS records
FROM hospital_beds
GROUP BY collection_week
ORDER BY collection_week DESC
