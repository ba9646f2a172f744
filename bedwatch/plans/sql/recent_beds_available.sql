SELECT collection_week, SUM(adult_beds) AS total_adult, SUM(pediatric_beds) AS total_pediatric
FROM hospital_beds
WHERE collection_week IN (SELECT DISTINCT collection_week FROM hospital_beds ORDER BY collection_week DESC LIMIT 5)
GROUP BY collection_week
ORDER BY collection_week DESC
