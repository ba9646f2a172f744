SELECT collection_week,
       SUM(icu_beds) AS icu_beds,
       SUM(icu_used) AS icu_used,
       SUM(covid_icu_patients) AS covid_icu_patients,
       SUM(icu_used) / NULLIF(SUM(icu_beds), 0) AS icu_utilization
FROM hospital_beds
GROUP BY collection_week
ORDER BY collection_week DESC
