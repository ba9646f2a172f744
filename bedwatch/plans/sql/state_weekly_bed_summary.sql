SELECT h.state, b.collection_week,
       SUM(b.adult_beds) AS total_adult,
       SUM(b.pediatric_beds) AS total_pediatric,
       SUM(b.adult_occupied) AS used_adult,
       SUM(b.pediatric_occupied) AS used_pediatric,
       SUM(b.adult_occupied) + SUM(b.pediatric_occupied) AS used,
       SUM(b.covid_beds) AS used_covid
FROM hospital_beds b JOIN hospital h ON h.hospital_pk = b.hospital
GROUP BY h.state, b.collection_week
