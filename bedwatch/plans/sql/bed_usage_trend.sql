SELECT collection_week,
       SUM(adult_occupied) + SUM(pediatric_occupied) AS all_used,
       SUM(covid_beds) AS used_covid
FROM hospital_beds
GROUP BY collection_week
ORDER BY collection_week
